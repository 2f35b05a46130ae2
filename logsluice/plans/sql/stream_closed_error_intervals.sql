SELECT window_start,
       count(*) FILTER (collected_at <= window_start + INTERVAL 15 MINUTES) AS n_published,
       count(*) FILTER (collected_at > window_start + INTERVAL 15 MINUTES) AS n_late
FROM entries
WHERE level = 'ERROR' AND hit AND log_date IS NOT NULL
GROUP BY window_start
