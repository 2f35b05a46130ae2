WITH repaired AS (
  WITH versions AS (
    SELECT file_id, byte_offset, line, collected_at AS read_at, true AS collected FROM log_lines
    UNION ALL
    SELECT file_id, byte_offset, line, fetched_at, false FROM refetched_lines WHERE line IS NOT NULL
  )
  SELECT file_id, byte_offset, line, read_at,
         CASE WHEN collected THEN 'kept'
              WHEN bool_or(collected) OVER (PARTITION BY file_id, byte_offset) THEN 'updated'
              ELSE 'inserted' END AS outcome
  FROM versions
  QUALIFY row_number() OVER (
    PARTITION BY file_id, byte_offset ORDER BY read_at DESC, collected DESC, encode(line) DESC) = 1
),
covered AS (
  SELECT file_id, byte_offset AS first_byte, byte_offset + strlen(line) + 1 AS next_byte
  FROM repaired WHERE line IS NOT NULL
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
