-- Runs of a member's lines, in offset order, with the same name and department.
WITH f AS (SELECT kafka_offset, broker_ts, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM member_lines),
m AS (SELECT kafka_offset, broker_ts, p[1] AS member_id, p[2] AS name, p[3] AS dept_id FROM f WHERE len(p) >= 3),
c AS (SELECT *, CASE WHEN lag(name) OVER w = name AND lag(dept_id) OVER w = dept_id THEN 0 ELSE 1 END AS opens
      FROM m WINDOW w AS (PARTITION BY member_id ORDER BY kafka_offset)),
g AS (SELECT *, sum(opens) OVER (PARTITION BY member_id ORDER BY kafka_offset) AS run FROM c),
r AS (SELECT member_id, run, any_value(name) AS name, any_value(dept_id) AS dept_id, min(kafka_offset) AS from_offset,
             arg_min(broker_ts, kafka_offset) AS valid_from, count(*)::BIGINT AS n_lines
      FROM g GROUP BY member_id, run)
SELECT member_id, name, dept_id, from_offset, valid_from,
       lead(valid_from) OVER (PARTITION BY member_id ORDER BY run) AS valid_to, n_lines
FROM r
