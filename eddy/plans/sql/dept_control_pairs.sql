-- Every pair of a department row and a control row.
SELECT d.dept_id, d.dept_name, d.arrival_ts, c.ctrl_ts, c.ctrl_value
FROM departments d CROSS JOIN control_values c
