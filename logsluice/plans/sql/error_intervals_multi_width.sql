SELECT width_minutes, time_bucket(to_minutes(width_minutes), ts) AS window_start,
       count(*) AS n, count(DISTINCT host) AS n_hosts
FROM (
  SELECT host, ts, unnest([1, 5, 15, 60]) AS width_minutes
  FROM entries WHERE level = 'ERROR' AND hit AND log_date IS NOT NULL
)
GROUP BY width_minutes, window_start
