WITH measured AS (
  SELECT level, file_id, byte_offset, payload_len, line, max(length(instance)) AS match_len
  FROM (SELECT *, unnest(instances) AS instance FROM entries)
  GROUP BY level, file_id, byte_offset, payload_len, line
)
SELECT level,
       row_number() OVER (
         PARTITION BY level ORDER BY match_len DESC, payload_len DESC, file_id, byte_offset) AS place,
       file_id, byte_offset, match_len, payload_len, line
FROM measured
QUALIFY place <= 10
