-- Matched and total counts of the employee search.
SELECT CAST((SELECT count(*) FROM ({search_employees})) AS BIGINT) AS matched,
       CAST((SELECT count(*) FROM employee) AS BIGINT) AS total
