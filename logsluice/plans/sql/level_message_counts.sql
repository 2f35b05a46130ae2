SELECT level, count(*) AS n FROM entries GROUP BY level
