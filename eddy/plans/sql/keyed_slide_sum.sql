-- Sum of event times per key in 10 s windows sliding every 5 s.
WITH f AS (SELECT arrival_seq, arrival_ts, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM keyed_lines),
k AS (SELECT arrival_seq, arrival_ts, p[1] AS key,
             CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS event_ms
      FROM f WHERE len(p) >= 2),
good AS (SELECT * REPLACE (event_ms::HUGEINT AS event_ms) FROM k WHERE event_ms IS NOT NULL),
w AS (SELECT key, event_ms, event_ms - (((event_ms % 5000) + 5000) % 5000) - i * 5000 AS ws
      FROM good, range(0, 2) t(i))
SELECT key, to_timestamp(0) + to_milliseconds((ws)::BIGINT) AS window_start,
       to_timestamp(0) + to_milliseconds((ws + 10000)::BIGINT) AS window_end, sum(event_ms)::BIGINT AS total
FROM w WHERE ws BETWEEN -9223372036854775 AND 9223372036854775 - 10000 GROUP BY key, ws
