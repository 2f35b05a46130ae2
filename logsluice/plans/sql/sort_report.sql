SELECT payload, count(*) AS n,
       row_number() OVER (ORDER BY encode(payload)) AS key_position,
       row_number() OVER (ORDER BY strlen(payload), encode(payload)) AS length_key_position
FROM entries
WHERE hit
GROUP BY payload
