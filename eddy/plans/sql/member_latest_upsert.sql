-- Each member's row with the greatest offset.
WITH f AS (SELECT kafka_offset, broker_ts, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM member_lines),
m AS (SELECT kafka_offset, broker_ts, p[1] AS member_id, p[2] AS name, p[3] AS dept_id FROM f WHERE len(p) >= 3)
SELECT member_id, arg_max(name, kafka_offset) AS name, arg_max(dept_id, kafka_offset) AS dept_id,
       max(kafka_offset) AS kafka_offset
FROM m GROUP BY member_id
