-- Top three titles per 600 s / 5 s event-time window, counting a row only in the windows still
-- open under the 10 s watermark of the rows that arrived before it.
WITH s AS (
  SELECT msg_value AS title, epoch_ms(broker_ts) AS ms, ingest_ts, kafka_partition, kafka_offset
  FROM title_messages WHERE msg_value IS NOT NULL),
m AS (
  SELECT title, ms, max(ms) OVER (ORDER BY ingest_ts, kafka_partition, kafka_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS wm
  FROM s),
w AS (
  SELECT title, ms - (((ms % 5000) + 5000) % 5000) - i * 5000 AS ws, wm FROM m, range(0, 120) t(i)),
c AS (SELECT ws, title, count(*) AS cnt FROM w WHERE wm IS NULL OR ws + 600000 - 1 > wm GROUP BY ws, title),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, title) AS rnk FROM c)
SELECT to_timestamp(0) + to_milliseconds(ws) AS window_start,
       to_timestamp(0) + to_milliseconds(ws + 600000) AS window_end,
       title, cnt::BIGINT AS cnt, rnk::INTEGER AS rnk
FROM r WHERE rnk <= 3
