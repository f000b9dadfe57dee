-- Top three titles per 600 s / 5 s consumer-clock window, for the windows that end by the latest
-- consumer time (the windows a stream over the whole topic has closed).
WITH s AS (
  SELECT msg_value AS title, epoch_ms(ingest_ts) AS ms FROM title_messages WHERE msg_value IS NOT NULL),
w AS (
  SELECT title, ms - (((ms % 5000) + 5000) % 5000) - i * 5000 AS ws FROM s, range(0, 120) t(i)),
c AS (SELECT ws, title, count(*) AS cnt FROM w GROUP BY ws, title),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, title) AS rnk FROM c)
SELECT to_timestamp(0) + to_milliseconds(ws) AS window_start,
       to_timestamp(0) + to_milliseconds(ws + 600000) AS window_end,
       title, cnt::BIGINT AS cnt, rnk::INTEGER AS rnk
FROM r WHERE rnk <= 3 AND ws + 600000 <= (SELECT max(ms) FROM s)
