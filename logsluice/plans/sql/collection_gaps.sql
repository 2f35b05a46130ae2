WITH covered AS (
  SELECT file_id, byte_offset AS first_byte, byte_offset + strlen(line) + 1 AS next_byte
  FROM log_lines WHERE line IS NOT NULL
  UNION ALL
  SELECT file_id, size_bytes, size_bytes FROM log_files
),
candidates AS (
  SELECT file_id,
         greatest(0, max(next_byte) OVER (
           PARTITION BY file_id ORDER BY first_byte ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
         )) AS gap_start,
         least(first_byte, size_bytes) AS gap_end
  FROM covered JOIN log_files USING (file_id)
  WHERE size_bytes > 0
)
SELECT *, gap_end - gap_start AS missing_bytes FROM candidates WHERE gap_end > gap_start
