-- Employees whose name or department name holds both 'li' and 'engineering', ignoring case.
SELECT e.id, e.name, d.name AS department
FROM employee e LEFT JOIN department d ON e.department_id = d.id
WHERE (contains(lower(e.name), 'li') OR coalesce(contains(lower(d.name), 'li'), false))
  AND (contains(lower(e.name), 'engineering') OR coalesce(contains(lower(d.name), 'engineering'), false))
