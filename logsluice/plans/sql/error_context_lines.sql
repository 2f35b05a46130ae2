WITH placed AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY byte_offset) AS place
  FROM (
    SELECT DISTINCT file_id, byte_offset, line, is_entry AND level = 'ERROR' AND hit AS is_target
    FROM logs WHERE line IS NOT NULL
  )
),
wanted AS (
  SELECT file_id, place + step AS place, abs(step) AS distance
  FROM (SELECT file_id, place, unnest([-2, -1, 0, 1, 2]) AS step FROM placed WHERE is_target)
)
SELECT file_id, byte_offset, line, min(distance) AS distance
FROM placed JOIN wanted USING (file_id, place)
GROUP BY file_id, byte_offset, line
