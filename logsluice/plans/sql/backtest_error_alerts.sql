WITH hits AS (
  SELECT DISTINCT file_id, byte_offset, host, window_start AS step FROM host_entries WHERE level = 'ERROR' AND hit
),
windows AS (
  SELECT host, window_end, count(*) AS score
  FROM (SELECT host, step + to_minutes(unnest([5, 10, 15])) AS window_end FROM hits)
  GROUP BY host, window_end
),
tickets AS (SELECT * FROM incidents WHERE host IS NOT NULL AND (closed_at IS NULL OR closed_at > opened_at)),
meetings AS (
  SELECT windows.*, incident_id, (epoch_us(window_end) - epoch_us(opened_at)) // 1000000 AS delay
  FROM windows JOIN tickets
    ON translate(windows.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
     = translate(tickets.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
  WHERE opened_at < window_end AND (closed_at IS NULL OR closed_at > window_end - INTERVAL 15 MINUTES)
),
thresholds AS (SELECT DISTINCT score AS threshold FROM windows),
catches AS (
  SELECT threshold, count(*) AS n, list_sort(list(delay))[(count(*) + 1) // 2] AS median_delay_s
  FROM (SELECT threshold, min(delay) AS delay FROM thresholds JOIN meetings ON score >= threshold
        GROUP BY threshold, incident_id)
  GROUP BY threshold
),
alerts AS (
  SELECT threshold, count(*) AS n_alerts, count(met) AS n_confirmed
  FROM windows
  LEFT JOIN (SELECT DISTINCT host, window_end, true AS met FROM meetings) USING (host, window_end)
  JOIN thresholds ON score >= threshold
  GROUP BY threshold
)
SELECT threshold, n_alerts, n_confirmed, n_alerts - n_confirmed AS n_false,
       (SELECT count(*) FROM tickets) AS n_tickets, coalesce(n, 0) AS n_caught, median_delay_s
FROM alerts LEFT JOIN catches USING (threshold)
