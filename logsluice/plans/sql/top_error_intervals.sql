SELECT bucket, interval_label, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, bucket) AS place
FROM entries JOIN labels ON slot = bucket
WHERE level = 'ERROR' AND hit
GROUP BY bucket, interval_label
