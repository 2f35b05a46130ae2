SELECT host, level, count(*) FILTER (delivery = 1) AS n_lines, count(*) FILTER (delivery > 1) AS n_extra_lines,
       count(*) FILTER (hit AND delivery = 1) AS n_hits, count(*) FILTER (hit AND delivery > 1) AS n_extra_hits,
       max(delivery) AS max_deliveries
FROM (SELECT host, level, hit, row_number() OVER (PARTITION BY file_id, byte_offset) AS delivery FROM entries)
GROUP BY host, level
