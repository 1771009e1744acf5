-- Employees per recent-birthday preset.
SELECT p.preset, e.id, e.name, e.birthday
FROM employee e JOIN (VALUES ('0', 1), ('1', 15), ('2', 30)) p(preset, days)
  ON e.birthday >= DATE '2025-01-01' - p.days * INTERVAL 1 DAY
