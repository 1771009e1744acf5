-- Employees at places 41 to 60 by id.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY id) AS position, id, name, phone, department_id FROM employee
) WHERE position BETWEEN 41 AND 60
