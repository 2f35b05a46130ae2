SELECT level, count(*) FILTER (hit AND in_range) AS n FROM entries GROUP BY level
