SELECT log_day, host, level, CASE WHEN log_day < DATE '2025-06-18' - 100 THEN 'summary' ELSE 'raw' END AS tier,
       count(*) AS n_lines, count(hit_length) AS n_hits, max(hit_length) AS max_len
FROM (
  SELECT DISTINCT file_id, byte_offset, coalesce(log_date, CAST(collected_at AS DATE)) AS log_day, host,
         CASE WHEN is_entry THEN level END AS level, CASE WHEN is_entry AND hit THEN payload_len END AS hit_length
  FROM logs
)
GROUP BY log_day, host, level
