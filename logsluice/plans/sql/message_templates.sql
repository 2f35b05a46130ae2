WITH masked AS (
  SELECT level, hit,
         [if(regexp_full_match(word, '[A-Za-z]+'), word, '<*>')
          FOR word IN tokens[list_position(tokens, '-') + 1:] IF word <> ''] AS words
  FROM entries
)
SELECT level,
       array_to_string(
         [word FOR word, place IN words IF place = 1 OR word <> '<*>' OR words[place - 1] <> '<*>'], ' '
       ) AS template,
       count(*) AS n_lines, count(*) FILTER (hit) AS n_hits
FROM masked
WHERE len(words) > 0
GROUP BY level, template
