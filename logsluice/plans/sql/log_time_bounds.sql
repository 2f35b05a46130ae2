WITH steps AS (
  SELECT *, tod_ms < lag(tod_ms) OVER (PARTITION BY file_id ORDER BY byte_offset) AS steps_back
  FROM (SELECT DISTINCT file_id, byte_offset, tod_ms FROM entries)
)
SELECT file_id, count(*) AS n_entries,
       arg_min(tod_ms, byte_offset) AS first_tod_ms, arg_max(tod_ms, byte_offset) AS last_tod_ms,
       count(*) FILTER (steps_back) AS n_backsteps,
       first_tod_ms <= 39863777 AND last_tod_ms >= 56888258 AS covers_range
FROM steps
GROUP BY file_id
