WITH latest AS (
  SELECT report_mode, report_lines FROM report_archive
  WHERE finished_at IS NOT NULL AND report_mode BETWEEN 1 AND 4
  QUALIFY row_number() OVER (
    PARTITION BY host, log_date, report_mode ORDER BY finished_at DESC, run_id DESC) = 1
),
texts AS (
  SELECT report_mode, unnest(report_lines) AS text,
         if(report_mode IN (1, 4), '(?s)^(.*)\t([0-9]{1,10})$', '(?s)^(.*),([0-9]{1,10})$') AS layout
  FROM latest
),
accepted AS (
  SELECT report_mode, regexp_extract(text, layout, 1) AS report_key,
         CAST(regexp_extract(text, layout, 2) AS BIGINT) AS number
  FROM texts WHERE regexp_matches(text, layout)
)
SELECT report_mode, report_key,
       CAST(if(report_mode = 4, max(number), sum(number)) AS BIGINT) AS report_value, count(*) AS n_lines
FROM accepted
GROUP BY report_mode, report_key
