WITH outcomes AS (
  SELECT DISTINCT file_id, byte_offset, log_date, if(is_entry, tod_ms, NULL) AS stored_ms,
         CASE WHEN coalesce(trim(line, ' '), '') = '' THEN 'blank'
              WHEN level IS NULL THEN 'too_few_tokens'
              WHEN tod_ms IS NULL THEN 'bad_time'
              ELSE 'stored' END AS outcome
  FROM logs
)
SELECT log_date, outcome, count(*) AS n_lines, count(DISTINCT file_id) AS n_files,
       min(stored_ms) AS min_tod_ms, max(stored_ms) AS max_tod_ms
FROM outcomes
GROUP BY log_date, outcome
