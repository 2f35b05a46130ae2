SELECT file_id, byte_offset, bucket, aligned.interval_label, legacy_bucket,
       legacy.interval_label AS legacy_label
FROM logs
LEFT JOIN labels AS aligned ON aligned.slot = bucket
LEFT JOIN labels AS legacy ON legacy.slot = legacy_bucket
