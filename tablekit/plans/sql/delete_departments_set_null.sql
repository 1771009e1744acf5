-- Employees after departments 2 and 3 are deleted.
SELECT id, name, gender, id_card, phone, birthday,
       CASE WHEN department_id IN (2, 3) THEN NULL ELSE department_id END AS department_id,
       title_id, enable, time, create_time, update_time
FROM employee
