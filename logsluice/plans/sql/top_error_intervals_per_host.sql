SELECT host, row_number() OVER (PARTITION BY host ORDER BY count(*) DESC, window_start) AS place,
       window_start, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY host) AS share
FROM host_entries
WHERE level = 'ERROR' AND hit
GROUP BY host, window_start
QUALIFY place <= 3
