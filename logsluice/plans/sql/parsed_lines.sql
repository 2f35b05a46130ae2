-- The standard settings are a range from 39863777 ms (11:04:23.777) to 56888258 ms (15:48:08.258)
-- and intervals of 300000 ms.
WITH split_lines AS (
  SELECT *, string_split(rtrim(line, ' '), ' ') AS tokens FROM log_lines
),
fields AS (
  SELECT *, tokens[3] AS level, tokens[-1] AS payload,
         CASE WHEN regexp_full_match(tokens[1], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}')
              THEN epoch_ms(TRY_CAST('1970-01-01 ' || tokens[1] AS TIMESTAMP)) END AS tod_ms,
         regexp_extract_all(tokens[-1], '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}') AS instances
  FROM split_lines
),
logs AS (
  SELECT *,
         len(instances) > 0 AS hit,
         tod_ms > 39863777 AND tod_ms < 56888258 AS in_range,
         length(regexp_replace(payload, '[\x{10000}-\x{10FFFF}]', '..', 'g')) AS payload_len,
         tod_ms IS NOT NULL AND level IS NOT NULL AS is_entry,
         CAST(floor((tod_ms - 39863777) / 300000) AS BIGINT) AS bucket,
         CAST(CASE WHEN abs(tod_ms - 39863777) < 300000 THEN 0
                   ELSE trunc((tod_ms - 39863777) / 300000) - 1 END AS BIGINT) AS legacy_bucket,
         CAST(log_date AS TIMESTAMP) + to_milliseconds(tod_ms) AS ts,
         CAST(log_date AS TIMESTAMP) + to_milliseconds(tod_ms - tod_ms % 300000) AS window_start
  FROM fields
),
entries AS (SELECT * FROM logs WHERE is_entry),
host_entries AS (SELECT * FROM entries WHERE host IS NOT NULL AND log_date IS NOT NULL),
level_words AS (SELECT unnest(['DEBUG', 'INFO', 'WARN', 'ERROR']) AS level),
labels AS (
  SELECT slot, strftime(epoch_ms(39863777 + slot * 300000), '%H:%M:%S.%g') || ' - '
               || strftime(epoch_ms(39863777 + (slot + 1) * 300000), '%H:%M:%S.%g') AS interval_label
  FROM range(-300, 300) AS slots(slot)
)
