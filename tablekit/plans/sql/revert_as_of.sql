-- Employees as they stood at 2024-07-01 00:00 UTC.
WITH r AS (SELECT DISTINCT * FROM employee_revisions WHERE ts <= TIMESTAMPTZ '2024-07-01 00:00:00+00'),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, revision_id DESC) = 1)
SELECT id, revision_id, ts AS version_ts, name, gender, phone, birthday, department_id, title_id, enable
FROM l WHERE NOT deleted
