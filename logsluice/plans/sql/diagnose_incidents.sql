WITH sightings AS (
  SELECT DISTINCT file_id, byte_offset, host, ts, unnest(instances) AS signature
  FROM host_entries WHERE level IN ('WARN', 'ERROR')
),
fleet AS (SELECT signature, count(*) AS n_fleet FROM sightings GROUP BY signature),
during AS (
  SELECT incident_id, signature,
         count(*) FILTER (sightings.host = incidents.host) AS n_inside,
         count(DISTINCT sightings.host) FILTER (sightings.host <> incidents.host) AS n_other_hosts
  FROM incidents JOIN sightings ON ts > opened_at AND ts < closed_at
  GROUP BY incident_id, signature
),
candidates AS (SELECT * FROM during JOIN fleet USING (signature) WHERE n_inside > 0),
best AS (
  SELECT * FROM candidates AS own
  WHERE NOT EXISTS (
    SELECT 1 FROM candidates AS rival
    WHERE rival.incident_id = own.incident_id
      AND (rival.n_inside * rival.n_inside * own.n_fleet, own.signature)
        > (own.n_inside * own.n_inside * rival.n_fleet, rival.signature)
  )
)
SELECT incident_id, signature, n_inside, n_fleet, n_other_hosts FROM incidents LEFT JOIN best USING (incident_id)
