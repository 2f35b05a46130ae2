WITH numbered AS (
  SELECT *, count(*) FILTER (is_entry) OVER (PARTITION BY file_id ORDER BY byte_offset) AS entry
  FROM (SELECT DISTINCT file_id, byte_offset, line, level, is_entry FROM logs WHERE line IS NOT NULL)
)
SELECT file_id, min(byte_offset) AS byte_offset, min(level) FILTER (is_entry) AS level, count(*) AS n_lines,
       string_agg(line, chr(10) ORDER BY byte_offset) AS entry_text
FROM numbered
GROUP BY file_id, entry
