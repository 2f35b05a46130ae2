WITH counts AS (
  SELECT bucket, level, instance, count(*) AS n
  FROM (SELECT bucket, level, unnest(instances) AS instance FROM entries WHERE in_range)
  GROUP BY bucket, level, instance
)
SELECT bucket, level, CAST(sum(n) AS BIGINT) AS n_instances, count(*) AS n_distinct,
       first(instance ORDER BY n DESC, instance) AS top_instance, max(n) AS top_n
FROM counts
GROUP BY bucket, level
