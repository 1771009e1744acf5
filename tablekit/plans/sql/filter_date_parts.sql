-- Employees created in March 2024 (UTC).
SELECT id, name, create_time FROM employee
WHERE create_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND create_time < TIMESTAMPTZ '2024-04-01 00:00:00+00'
