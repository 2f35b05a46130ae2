SELECT level, count(*) AS n_lines, count(*) FILTER (hit) AS n_payload_hits,
       count(*) FILTER (NOT hit AND regexp_matches(line, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}')) AS n_missed,
       n_missed / nullif(n_missed + n_payload_hits, 0) AS missed_share
FROM entries
GROUP BY level
