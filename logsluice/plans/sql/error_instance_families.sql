WITH RECURSIVE mentions AS (
  SELECT DISTINCT host, instances[1] AS leader, unnest(instances) AS instance
  FROM entries WHERE level = 'ERROR'
),
links AS (SELECT leader AS one, instance AS other FROM mentions UNION SELECT instance, leader FROM mentions),
reachable(instance, origin) AS (
  SELECT instance, instance FROM mentions
  UNION
  SELECT other, origin FROM reachable JOIN links ON one = instance WHERE origin < other
),
members AS (SELECT instance, min(origin) AS family FROM reachable GROUP BY instance),
families AS (
  SELECT family, count(DISTINCT instance) AS family_size, count(DISTINCT host) AS n_hosts
  FROM members JOIN mentions USING (instance) GROUP BY family
)
SELECT instance, family, family_size, n_hosts FROM members JOIN families USING (family)
