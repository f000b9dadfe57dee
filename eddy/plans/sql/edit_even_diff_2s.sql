-- Sum of even byte changes of all editors in 2 s windows.
WITH e AS (SELECT byte_diff, epoch_ms(edit_ts) AS ms FROM edit_events WHERE byte_diff % 2 = 0),
g AS (SELECT ms - (((ms % 2000) + 2000) % 2000) AS ws, sum(byte_diff) AS total FROM e GROUP BY 1)
SELECT to_timestamp(0) + to_milliseconds(ws) AS window_start,
       to_timestamp(0) + to_milliseconds(ws + 2000) AS window_end, total::BIGINT AS total
FROM g
