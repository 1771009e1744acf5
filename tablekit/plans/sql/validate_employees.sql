-- Every violation of the employee field rules.
SELECT DISTINCT * FROM (
  SELECT id, 'name' AS "column", 'required' AS rule FROM employee WHERE name IS NULL OR regexp_full_match(name, '\s*')
  UNION ALL SELECT id, 'name', 'max_length' FROM employee WHERE length(name) > 128
  UNION ALL SELECT id, 'id_card', 'max_length' FROM employee WHERE length(id_card) > 18
  UNION ALL SELECT id, 'phone', 'required' FROM employee WHERE phone IS NULL OR phone = ''
  UNION ALL SELECT id, 'phone', 'max_length' FROM employee WHERE length(phone) > 11
  UNION ALL SELECT id, 'gender', 'choices' FROM employee WHERE gender IS NULL OR gender NOT IN (0, 1, 2)
  UNION ALL SELECT id, 'birthday', 'required' FROM employee WHERE birthday IS NULL
  UNION ALL SELECT id, 'department_id', 'required' FROM employee WHERE department_id IS NULL
  UNION ALL SELECT id, 'title_id', 'required' FROM employee WHERE title_id IS NULL
  UNION ALL SELECT id, 'id', 'unique' FROM employee GROUP BY id HAVING count(*) > 1
)
