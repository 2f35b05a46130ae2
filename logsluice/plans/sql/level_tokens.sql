SELECT file_id, byte_offset, line, level
FROM (SELECT file_id, byte_offset, line, unnest(tokens) AS level FROM logs)
JOIN level_words USING (level)
