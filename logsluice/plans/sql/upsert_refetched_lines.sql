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
