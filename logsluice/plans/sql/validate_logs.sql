SELECT file_id, byte_offset, line,
       CASE WHEN coalesce(trim(line, ' '), '') = '' THEN 'blank'
            WHEN level IS NULL THEN 'too_few_tokens'
            WHEN tod_ms IS NULL THEN 'bad_time' END AS reject_reason
FROM logs
