WITH counts AS (
  SELECT host, window_start, count(*) AS n,
         window_start - lag(window_start) OVER (PARTITION BY host ORDER BY window_start) AS pause
  FROM host_entries WHERE level = 'ERROR' AND hit GROUP BY host, window_start
),
numbered AS (
  SELECT *, count(*) FILTER (pause > INTERVAL 5 MINUTES) OVER (PARTITION BY host ORDER BY window_start) AS streak
  FROM counts
)
SELECT host, min(window_start) AS streak_start, max(window_start) + INTERVAL 5 MINUTES AS streak_end,
       count(*) AS n_windows, CAST(sum(n) AS BIGINT) AS n_hits, max(n) AS peak_hits
FROM numbered
GROUP BY host, streak
HAVING count(*) >= 2
