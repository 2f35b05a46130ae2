SELECT level, payload_len AS max_len, file_id, byte_offset
FROM logs
WHERE hit AND level IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY level ORDER BY payload_len DESC, file_id, byte_offset) = 1
