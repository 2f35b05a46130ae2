SELECT level, match_len, payload_len
FROM (SELECT level, length(unnest(instances)) AS match_len, payload_len FROM entries)
QUALIFY row_number() OVER (PARTITION BY level ORDER BY match_len DESC, payload_len DESC) = 1
