WITH named AS (
  SELECT coalesce(app, 'unknown') AS app, coalesce(entries.host, 'unknown') AS host,
         level, file_id, hit, payload_len
  FROM entries LEFT JOIN log_files USING (file_id)
)
SELECT CASE grouping(app, host) WHEN 0 THEN 'host' WHEN 1 THEN 'app' ELSE 'fleet' END AS grain,
       app, host, level, count(*) AS n_lines, count(*) FILTER (hit) AS n_hits,
       count(DISTINCT file_id) AS n_files, max(payload_len) FILTER (hit) AS max_len
FROM named
GROUP BY level, ROLLUP (app, host)
