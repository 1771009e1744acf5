-- Employee genders and ledger types with their declared labels.
SELECT 'employee' AS source, id, gender AS code,
       CASE gender WHEN 0 THEN 'unknown' WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS label,
       gender IN (0, 1, 2) AS known
FROM employee
UNION ALL
SELECT 'ledger', id, type, CASE type WHEN 0 THEN 'income' WHEN 1 THEN 'expense' END, type IN (0, 1)
FROM ledger
