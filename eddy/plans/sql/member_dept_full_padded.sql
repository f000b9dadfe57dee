-- Full join; the missing side is padded with the text 'null'.
WITH f AS (SELECT kafka_offset, broker_ts, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM member_lines),
m AS (SELECT kafka_offset, broker_ts, p[1] AS member_id, p[2] AS name, p[3] AS dept_id FROM f WHERE len(p) >= 3)
SELECT m.kafka_offset,
       CASE WHEN m.dept_id IS NULL THEN 'null' ELSE m.member_id END AS member_id,
       CASE WHEN m.dept_id IS NULL THEN 'null' ELSE m.name END AS name,
       COALESCE(m.dept_id, d.dept_id) AS dept_id,
       CASE WHEN d.dept_id IS NULL THEN 'null' ELSE d.dept_name END AS dept_name
FROM m FULL JOIN departments d ON m.dept_id = d.dept_id
