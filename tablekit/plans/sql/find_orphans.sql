-- Employee foreign keys naming no parent.
SELECT id, 'department_id' AS "column", department_id AS value FROM employee
WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT id FROM department)
UNION ALL
SELECT id, 'title_id', title_id FROM employee
WHERE title_id IS NOT NULL AND title_id NOT IN (SELECT id FROM job_title)
