WITH words AS (SELECT is_entry, unnest(tokens) AS level, generate_subscripts(tokens, 1) AS place FROM logs)
SELECT level, count(place) AS n_tokens,
       count(*) FILTER (is_entry AND place = 3) AS n_as_level,
       count(*) FILTER (is_entry AND place <> 3) AS n_elsewhere,
       count(*) FILTER (NOT is_entry) AS n_in_malformed
FROM level_words LEFT JOIN words USING (level)
GROUP BY level
