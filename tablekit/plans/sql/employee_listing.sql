-- Employees with their department name.
SELECT e.id, e.name, e.gender, e.phone, e.birthday, d.name AS department, e.enable, e.create_time
FROM employee e LEFT JOIN department d ON e.department_id = d.id
