SELECT failure.file_id, failure.byte_offset,
       warning.file_id AS warn_file_id, warning.byte_offset AS warn_byte_offset,
       epoch_ms(failure.ts) - epoch_ms(warning.ts) AS lead_ms
FROM (SELECT host, ts, file_id, byte_offset FROM host_entries WHERE level = 'ERROR' AND hit) AS failure
LEFT JOIN (SELECT host, ts, file_id, byte_offset FROM host_entries WHERE level = 'WARN') AS warning
  ON warning.host = failure.host AND warning.ts < failure.ts AND warning.ts >= failure.ts - INTERVAL 10 MINUTES
QUALIFY row_number() OVER (
  PARTITION BY failure.file_id, failure.byte_offset
  ORDER BY warning.ts DESC, warning.file_id DESC, warning.byte_offset DESC) = 1
