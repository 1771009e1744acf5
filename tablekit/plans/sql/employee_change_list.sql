-- The employee admin list: search 'li', department 3, created in 2024, first page by id descending.
WITH m AS (
  SELECT e.id, e.name, e.gender, e.phone, e.birthday, d.name AS department, e.enable, e.create_time
  FROM employee e LEFT JOIN department d ON e.department_id = d.id
  WHERE (contains(lower(e.name), 'li') OR coalesce(contains(lower(d.name), 'li'), false))
    AND e.department_id = 3
    AND e.create_time >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND e.create_time < TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY id DESC) AS position, m.*,
         count(*) OVER () AS matched, (SELECT count(*) FROM employee) AS total
  FROM m
) WHERE position <= 10
