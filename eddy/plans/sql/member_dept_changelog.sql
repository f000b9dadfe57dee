-- Changelog of the lin member / department left join as rows arrive (departments first at
-- equal times): matched adds, padded adds, and the withdrawal of a padded row when its first
-- department arrives.
WITH f AS (SELECT kafka_offset, broker_ts, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM member_lines),
m AS (SELECT kafka_offset, broker_ts, p[1] AS member_id, p[2] AS name, p[3] AS dept_id FROM f WHERE len(p) >= 3),
l AS (SELECT * FROM m WHERE name = 'lin'),
pairs AS (SELECT l.*, d.dept_name, d.arrival_ts FROM l JOIN departments d ON l.dept_id = d.dept_id),
st AS (SELECT l.kafka_offset,
              bool_or(p.arrival_ts <= l.broker_ts) AS has_before,
              min(CASE WHEN p.arrival_ts > l.broker_ts THEN p.arrival_ts END) AS first_after
       FROM l LEFT JOIN pairs p ON p.kafka_offset = l.kafka_offset GROUP BY l.kafka_offset)
SELECT kafka_offset, member_id, name, dept_id, dept_name, true AS is_add,
       CASE WHEN arrival_ts <= broker_ts THEN broker_ts ELSE arrival_ts END AS change_ts
FROM pairs
UNION ALL
SELECT l.kafka_offset, member_id, name, dept_id, NULL::VARCHAR, true, broker_ts
FROM l JOIN st ON l.kafka_offset = st.kafka_offset WHERE NOT COALESCE(has_before, false)
UNION ALL
SELECT l.kafka_offset, member_id, name, dept_id, NULL::VARCHAR, false, first_after
FROM l JOIN st ON l.kafka_offset = st.kafka_offset
WHERE NOT COALESCE(has_before, false) AND first_after IS NOT NULL
