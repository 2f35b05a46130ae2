SELECT bucket, interval_label, level, count(*) AS n_lines, count(*) FILTER (hit) AS n_matched
FROM entries JOIN labels ON slot = bucket
WHERE in_range
GROUP BY bucket, interval_label, level
