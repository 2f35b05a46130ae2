SELECT slot AS bucket, interval_label,
       count(*) FILTER (level = 'DEBUG') AS n_debug,
       count(*) FILTER (level = 'INFO') AS n_info,
       count(*) FILTER (level = 'WARN') AS n_warn,
       count(*) FILTER (level = 'ERROR') AS n_error,
       count(*) FILTER (level NOT IN ('DEBUG', 'INFO', 'WARN', 'ERROR')) AS n_other
FROM labels LEFT JOIN (SELECT bucket, level FROM entries WHERE hit AND in_range) ON slot = bucket
WHERE slot BETWEEN 0 AND 56
GROUP BY slot, interval_label
