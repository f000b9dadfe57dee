-- Per well-formed line: running max, watermark, window end and lateness.
WITH f AS (SELECT arrival_seq, arrival_ts, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM keyed_lines),
k AS (SELECT arrival_seq, arrival_ts, p[1] AS key,
             CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS event_ms
      FROM f WHERE len(p) >= 2),
good AS (SELECT * REPLACE (event_ms::HUGEINT AS event_ms) FROM k WHERE event_ms IS NOT NULL),
m AS (SELECT *, max(event_ms) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_ts,
             max(event_ms) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM good)
SELECT arrival_seq, key, event_ms::BIGINT AS event_ms, max_ts::BIGINT AS max_ts, TRY_CAST(max_ts - 10000 AS BIGINT) AS watermark,
       TRY_CAST(event_ms - (((event_ms % 3000) + 3000) % 3000) + 3000 AS BIGINT) AS window_end,
       COALESCE(event_ms - (((event_ms % 3000) + 3000) % 3000) + 3000 - 1 <= prev_max - 10000, false) AS is_late
FROM m
