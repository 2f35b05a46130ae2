SELECT level, max(payload_len) AS max_len FROM logs WHERE hit AND level IS NOT NULL GROUP BY level
