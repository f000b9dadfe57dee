-- Net bytes per editor in 5 s event-time windows.
WITH e AS (SELECT editor, byte_diff, epoch_ms(edit_ts) AS ms FROM edit_events WHERE editor IS NOT NULL),
g AS (SELECT editor, ms - (((ms % 5000) + 5000) % 5000) AS ws, sum(byte_diff) AS total FROM e GROUP BY 1, 2)
SELECT editor, to_timestamp(0) + to_milliseconds(ws) AS window_start,
       to_timestamp(0) + to_milliseconds(ws + 5000) AS window_end, total::BIGINT AS total
FROM g
