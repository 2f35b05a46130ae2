WITH numbered AS (
  SELECT *, count(*) FILTER (is_entry) OVER (PARTITION BY file_id ORDER BY byte_offset) AS entry
  FROM (SELECT DISTINCT file_id, byte_offset, line, level, is_entry FROM logs WHERE line IS NOT NULL)
),
named AS (
  SELECT *, nullif(
    regexp_extract(line, '^(?:Caused by: )?([A-Za-z0-9_.$]+(?:Exception|Error))(?::|$)', 1), '') AS name
  FROM numbered
),
traces AS (
  SELECT file_id, arg_min(name, byte_offset) AS thrown, arg_max(name, byte_offset) AS root_cause
  FROM named
  GROUP BY file_id, entry
  HAVING bool_or(is_entry AND level = 'ERROR') AND count(name) > 0
)
SELECT thrown, root_cause, count(*) AS n_entries, count(DISTINCT file_id) AS n_files
FROM traces
GROUP BY thrown, root_cause
