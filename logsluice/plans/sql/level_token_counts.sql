SELECT level, count(*) AS n
FROM (SELECT unnest(tokens) AS level FROM logs) JOIN level_words USING (level)
GROUP BY level
