WITH once AS (SELECT DISTINCT file_id, byte_offset, host, ts, instances FROM host_entries WHERE level = 'ERROR')
SELECT instance, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts,
       first(host ORDER BY ts, host) AS first_host
FROM (SELECT host, ts, unnest(instances) AS instance FROM once)
GROUP BY instance
