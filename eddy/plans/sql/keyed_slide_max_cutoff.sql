-- Largest event time per key in 10 s / 5 s windows that still accept rows by the arrival clock.
WITH f AS (SELECT arrival_seq, arrival_ts, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM keyed_lines),
k AS (SELECT arrival_seq, arrival_ts, p[1] AS key,
             CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS event_ms
      FROM f WHERE len(p) >= 2),
good AS (SELECT * REPLACE (event_ms::HUGEINT AS event_ms) FROM k WHERE event_ms IS NOT NULL),
w AS (SELECT key, event_ms, epoch_ms(arrival_ts) AS arr,
             event_ms - (((event_ms % 5000) + 5000) % 5000) - i * 5000 AS ws
      FROM good, range(0, 2) t(i)),
g AS (SELECT key, ws, max(event_ms) AS max_ms FROM w WHERE ws + 10000 - 1 > arr - 5000 GROUP BY key, ws)
SELECT key, to_timestamp(0) + to_milliseconds((ws)::BIGINT) AS window_start,
       to_timestamp(0) + to_milliseconds((ws + 10000)::BIGINT) AS window_end, max_ms::BIGINT AS max_ms
FROM g
WHERE ws BETWEEN -9223372036854775 AND 9223372036854775 - 10000
