-- Member lines with fewer than three fields once trailing empty fields are dropped.
WITH f AS (SELECT kafka_offset, broker_ts, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM member_lines)
SELECT kafka_offset, broker_ts FROM f WHERE COALESCE(len(p) < 3, true)
