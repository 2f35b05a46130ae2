WITH counts AS (
  SELECT host, window_start, count(*) AS n_lines, count(*) FILTER (level = 'ERROR') AS n_errors
  FROM host_entries GROUP BY host, window_start
)
SELECT *, CAST(sum(n_lines) OVER last_hour AS BIGINT) AS hour_lines,
       CAST(sum(n_errors) OVER last_hour AS BIGINT) AS hour_errors,
       hour_errors / hour_lines AS error_rate
FROM counts
WINDOW last_hour AS (
  PARTITION BY host ORDER BY window_start RANGE BETWEEN INTERVAL 55 MINUTES PRECEDING AND CURRENT ROW)
