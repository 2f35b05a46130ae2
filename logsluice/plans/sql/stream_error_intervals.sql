SELECT begins AS window_start, begins + INTERVAL 5 MINUTES AS window_end, count(*) AS n
FROM (
  SELECT CAST(log_date AS TIMESTAMP) + to_milliseconds(39863777 + bucket * 300000) AS begins
  FROM entries WHERE level = 'ERROR' AND hit AND log_date IS NOT NULL
)
GROUP BY begins
