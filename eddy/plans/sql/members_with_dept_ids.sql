-- Every member row with the sorted list of all department ids.
WITH f AS (SELECT kafka_offset, broker_ts, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM member_lines),
m AS (SELECT kafka_offset, broker_ts, p[1] AS member_id, p[2] AS name, p[3] AS dept_id FROM f WHERE len(p) >= 3)
SELECT kafka_offset, member_id, dept_id,
       COALESCE((SELECT list_sort(list(dept_id)) FROM departments), []::VARCHAR[]) AS all_dept_ids
FROM m
