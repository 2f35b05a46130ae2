SELECT host, level, count(*) AS n
FROM (SELECT coalesce(host, 'unknown') AS host, unnest(tokens) AS level FROM logs)
JOIN level_words USING (level)
GROUP BY host, level
