WITH marked AS (
  SELECT file_id, byte_offset, host, level, ts, instances[1] AS instance FROM host_entries WHERE hit
)
SELECT warning.file_id, warning.byte_offset, instance,
       min(epoch_ms(failure.ts) - epoch_ms(warning.ts)) AS delay_ms
FROM marked AS warning JOIN marked AS failure USING (host, instance)
WHERE warning.level = 'WARN' AND failure.level = 'ERROR'
  AND failure.ts > warning.ts AND failure.ts <= warning.ts + INTERVAL 10 MINUTES
GROUP BY warning.file_id, warning.byte_offset, instance
