SELECT level, instance, count(*) AS n
FROM (SELECT level, unnest(instances) AS instance FROM entries)
GROUP BY level, instance
