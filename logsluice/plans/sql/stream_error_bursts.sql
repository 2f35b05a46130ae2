WITH pauses AS (
  SELECT host, ts, ts - lag(ts) OVER (PARTITION BY host ORDER BY ts) AS pause
  FROM host_entries WHERE level = 'ERROR'
),
numbered AS (
  SELECT *, count(*) FILTER (pause > INTERVAL 5 MINUTES) OVER (PARTITION BY host ORDER BY ts) AS burst
  FROM pauses
)
SELECT host, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_errors
FROM numbered
GROUP BY host, burst
