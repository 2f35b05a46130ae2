WITH daily AS (
  SELECT host, log_date, count(*) AS n_lines, count(*) FILTER (level = 'ERROR' AND hit) AS n_error_hits
  FROM host_entries GROUP BY host, log_date
)
SELECT daily.*, previous.n_error_hits AS previous_hits,
       (daily.n_error_hits - previous.n_error_hits) / nullif(previous.n_error_hits, 0) AS relative_change
FROM daily
LEFT JOIN daily AS previous ON previous.host = daily.host AND previous.log_date = daily.log_date - 1
