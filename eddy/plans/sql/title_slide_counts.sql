-- Sales per title in every 600 s window sliding every 5 s on the consumer clock.
WITH s AS (
  SELECT msg_value AS title, epoch_ms(ingest_ts) AS ms FROM title_messages WHERE msg_value IS NOT NULL),
w AS (
  SELECT title, ms - (((ms % 5000) + 5000) % 5000) - i * 5000 AS ws FROM s, range(0, 120) t(i))
SELECT to_timestamp(0) + to_milliseconds(ws) AS window_start,
       to_timestamp(0) + to_milliseconds(ws + 600000) AS window_end,
       title, count(*)::BIGINT AS cnt
FROM w GROUP BY ws, title
