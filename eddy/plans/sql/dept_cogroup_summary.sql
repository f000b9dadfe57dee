-- Per dept_id on either side: member rows and sorted department names.
WITH f AS (SELECT kafka_offset, broker_ts, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM member_lines),
m AS (SELECT kafka_offset, broker_ts, p[1] AS member_id, p[2] AS name, p[3] AS dept_id FROM f WHERE len(p) >= 3),
mc AS (SELECT dept_id, count(*) AS n FROM m GROUP BY dept_id),
dn AS (SELECT dept_id, list_sort(list(dept_name), 'ASC', 'NULLS LAST') AS names FROM departments GROUP BY dept_id)
SELECT COALESCE(mc.dept_id, dn.dept_id) AS dept_id, COALESCE(mc.n, 0)::BIGINT AS n_member_rows,
       COALESCE(dn.names, []::VARCHAR[]) AS dept_names
FROM mc FULL JOIN dn ON mc.dept_id = dn.dept_id
