-- Employees after clearing dangling departments and disabling those employees, saved at 2025-01-01 UTC.
WITH e AS (
  SELECT *, department_id IS NOT NULL AND department_id NOT IN (SELECT id FROM department) AS hit FROM employee
)
SELECT id, name, gender, id_card, phone, birthday,
       CASE WHEN hit THEN NULL ELSE department_id END AS department_id, title_id,
       CASE WHEN hit THEN false ELSE enable END AS enable,
       CASE WHEN hit THEN '00:00:00.000000' ELSE time END AS time,
       CASE WHEN hit THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE create_time END AS create_time,
       CASE WHEN hit THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE update_time END AS update_time
FROM e
