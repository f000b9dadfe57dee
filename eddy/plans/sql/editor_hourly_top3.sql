-- Three editors with the most edits per hour, with their net bytes.
WITH e AS (SELECT editor, byte_diff, epoch_ms(edit_ts) AS ms FROM edit_events WHERE editor IS NOT NULL),
g AS (SELECT ms - (((ms % 3600000) + 3600000) % 3600000) AS ws, editor, count(*) AS n_edits,
             sum(byte_diff) AS n_bytes FROM e GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY n_edits DESC, editor) AS rnk FROM g)
SELECT to_timestamp(0) + to_milliseconds(ws) AS window_start,
       to_timestamp(0) + to_milliseconds(ws + 3600000) AS window_end,
       editor, n_edits::BIGINT AS n_edits, n_bytes::BIGINT AS n_bytes, rnk::INTEGER AS rnk
FROM r WHERE rnk <= 3
