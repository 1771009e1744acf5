-- Enabled employees of department 3, all columns.
SELECT * FROM employee WHERE department_id = 3 AND enable = true
