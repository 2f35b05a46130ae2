WITH lags AS (
  SELECT DISTINCT host, file_id, byte_offset,
         CAST(floor((epoch_us(collected_at) - epoch_us(ts)) / 1000) AS BIGINT) AS lag_ms
  FROM host_entries
)
SELECT host, count(*) AS n_lines, count(*) FILTER (lag_ms < 0) AS n_early,
       count(*) FILTER (lag_ms > 300000) AS n_late,
       list(lag_ms ORDER BY lag_ms)[(count(*) + 1) // 2] AS median_lag_ms, max(lag_ms) AS max_lag_ms
FROM lags
GROUP BY host
