WITH both_ways AS (
  SELECT unnest([legacy_bucket, bucket]) AS slot, unnest([true, false]) AS is_legacy
  FROM entries WHERE level = 'ERROR' AND hit
)
SELECT interval_label, count(*) FILTER (is_legacy) AS n_legacy, count(*) FILTER (NOT is_legacy) AS n_aligned,
       n_legacy - n_aligned AS difference
FROM both_ways JOIN labels USING (slot)
GROUP BY interval_label
