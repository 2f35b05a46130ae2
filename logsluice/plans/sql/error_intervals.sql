SELECT interval_label, count(*) AS n
FROM entries JOIN labels ON slot = legacy_bucket
WHERE level = 'ERROR' AND hit
GROUP BY interval_label
