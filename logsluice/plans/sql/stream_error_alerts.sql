WITH once AS (
  SELECT DISTINCT file_id, byte_offset, host, window_start AS step, level = 'ERROR' AND hit AS is_error_hit
  FROM host_entries
)
SELECT host, window_start, count(*) FILTER (is_error_hit) AS n_error_hits, count(*) AS n_lines
FROM (SELECT host, is_error_hit, step - to_minutes(unnest([0, 5, 10])) AS window_start FROM once)
GROUP BY host, window_start
HAVING n_error_hits >= 5
