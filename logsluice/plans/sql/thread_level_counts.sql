WITH headers AS (
  SELECT file_id, hit,
         regexp_extract(line, '^[^ ]* \[([^\]]*)\] +(TRACE|DEBUG|INFO|WARN|ERROR)(?: |$)',
                        ['thread', 'level']) AS header
  FROM logs WHERE tod_ms IS NOT NULL
)
SELECT header.thread AS thread, header.level AS level, count(*) AS n_lines,
       count(DISTINCT file_id) AS n_files, count(*) FILTER (hit) AS n_hits
FROM headers
WHERE header.level <> ''
GROUP BY header.thread, header.level
