-- Count, first and last time per key and 3 s window, without rows behind the 10 s watermark.
WITH f AS (SELECT arrival_seq, arrival_ts, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM keyed_lines),
k AS (SELECT arrival_seq, arrival_ts, p[1] AS key,
             CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS event_ms
      FROM f WHERE len(p) >= 2),
good AS (SELECT * REPLACE (event_ms::HUGEINT AS event_ms) FROM k WHERE event_ms IS NOT NULL),
m AS (SELECT *, max(event_ms) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS wm
      FROM good),
w AS (SELECT key, event_ms, event_ms - (((event_ms % 3000) + 3000) % 3000) AS ws, wm FROM m),
g AS (SELECT key, ws, count(*) AS n, min(event_ms) AS first_ms, max(event_ms) AS last_ms FROM w
      WHERE wm IS NULL OR ws + 3000 - 1 > wm GROUP BY key, ws)
SELECT key, to_timestamp(0) + to_milliseconds((ws)::BIGINT) AS window_start,
       to_timestamp(0) + to_milliseconds((ws + 3000)::BIGINT) AS window_end, n::BIGINT AS n, first_ms::BIGINT AS first_ms, last_ms::BIGINT AS last_ms
FROM g
WHERE ws BETWEEN -9223372036854775 AND 9223372036854775 - 3000
