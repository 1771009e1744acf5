-- Deleted employees absent from the current table, with their state at deletion.
WITH l AS (SELECT * FROM (SELECT DISTINCT * FROM employee_revisions)
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, revision_id DESC) = 1)
SELECT id, revision_id, ts AS deleted_at, user_name AS deleted_by, name, gender, phone, birthday,
       department_id, title_id, enable
FROM l WHERE deleted AND id NOT IN (SELECT id FROM employee WHERE id IS NOT NULL)
