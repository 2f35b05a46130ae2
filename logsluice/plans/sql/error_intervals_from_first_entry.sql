WITH anchored AS (
  SELECT file_id, level, hit, tod_ms,
         first_value(tod_ms) OVER (PARTITION BY file_id ORDER BY byte_offset) AS anchor
  FROM entries
),
slices AS (
  SELECT file_id, anchor, CAST(floor((tod_ms - anchor) / 300000) AS BIGINT) AS bucket
  FROM anchored WHERE level = 'ERROR' AND hit
)
SELECT file_id, bucket, anchor + 300000 * bucket AS start_ms, count(*) AS n
FROM slices
GROUP BY file_id, anchor, bucket
