SELECT * FROM (
  SELECT log_date, 1 AS report_mode, level AS report_key, count(*) FILTER (hit AND in_range) AS report_value
  FROM entries GROUP BY log_date, level
  UNION ALL
  SELECT log_date, 2, interval_label, count(*)
  FROM entries JOIN labels ON slot = legacy_bucket WHERE level = 'ERROR' AND hit
  GROUP BY log_date, interval_label
  UNION ALL
  SELECT log_date, 3, level, count(*)
  FROM (SELECT log_date, unnest(tokens) AS level FROM logs) JOIN level_words USING (level)
  GROUP BY log_date, level
  UNION ALL
  SELECT log_date, 4, level, max(payload_len)
  FROM logs WHERE hit AND level IS NOT NULL GROUP BY log_date, level
)
WHERE log_date IS NOT NULL
