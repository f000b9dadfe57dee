-- Every member row paired with every department row of its dept_id.
WITH f AS (SELECT kafka_offset, broker_ts, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM member_lines),
m AS (SELECT kafka_offset, broker_ts, p[1] AS member_id, p[2] AS name, p[3] AS dept_id FROM f WHERE len(p) >= 3)
SELECT m.kafka_offset, m.member_id, m.name, m.dept_id, d.dept_name
FROM m JOIN departments d ON m.dept_id = d.dept_id
