SELECT host, level, count(*) AS n_lines, count(*) FILTER (hit AND in_range) AS n_in_range,
       max(payload_len) FILTER (hit) AS max_len
FROM entries
WHERE host IS NOT NULL
GROUP BY host, level
