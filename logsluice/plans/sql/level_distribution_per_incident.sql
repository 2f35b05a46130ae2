SELECT incident_id, level, count(*) AS n_lines, count(*) FILTER (hit) AS n_hits
FROM host_entries JOIN incidents USING (host)
WHERE ts > opened_at AND ts < closed_at
GROUP BY incident_id, level
