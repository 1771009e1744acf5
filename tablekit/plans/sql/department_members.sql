-- Departments with the sorted ids of their employees.
SELECT d.id, d.name,
       coalesce(list_sort(list(DISTINCT e.id) FILTER (WHERE e.id IS NOT NULL)), []::BIGINT[]) AS employee_ids,
       CAST(count(DISTINCT e.id) AS BIGINT) AS employees
FROM department d LEFT JOIN employee e ON e.department_id = d.id
GROUP BY d.id, d.name
