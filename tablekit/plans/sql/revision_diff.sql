-- Field changes between consecutive employee versions.
WITH r AS (SELECT DISTINCT * FROM employee_revisions), p AS (
  SELECT id, revision_id, row_number() OVER w AS version,
    name, lag(name) OVER w AS p_name, gender, lag(gender) OVER w AS p_gender,
    phone, lag(phone) OVER w AS p_phone, birthday, lag(birthday) OVER w AS p_birthday,
    department_id, lag(department_id) OVER w AS p_department_id, title_id, lag(title_id) OVER w AS p_title_id,
    enable, lag(enable) OVER w AS p_enable
  FROM r WINDOW w AS (PARTITION BY id ORDER BY ts, revision_id)
), q AS (SELECT * FROM p WHERE version > 1)
SELECT id, revision_id, CAST(version AS INTEGER) AS version, 'name' AS field, p_name AS old_value, name AS new_value FROM q WHERE name IS DISTINCT FROM p_name
UNION ALL SELECT id, revision_id, CAST(version AS INTEGER), 'gender', CAST(p_gender AS VARCHAR), CAST(gender AS VARCHAR) FROM q WHERE gender IS DISTINCT FROM p_gender
UNION ALL SELECT id, revision_id, CAST(version AS INTEGER), 'phone', p_phone, phone FROM q WHERE phone IS DISTINCT FROM p_phone
UNION ALL SELECT id, revision_id, CAST(version AS INTEGER), 'birthday', strftime(p_birthday, '%Y-%m-%d'), strftime(birthday, '%Y-%m-%d') FROM q WHERE birthday IS DISTINCT FROM p_birthday
UNION ALL SELECT id, revision_id, CAST(version AS INTEGER), 'department_id', CAST(p_department_id AS VARCHAR), CAST(department_id AS VARCHAR) FROM q WHERE department_id IS DISTINCT FROM p_department_id
UNION ALL SELECT id, revision_id, CAST(version AS INTEGER), 'title_id', CAST(p_title_id AS VARCHAR), CAST(title_id AS VARCHAR) FROM q WHERE title_id IS DISTINCT FROM p_title_id
UNION ALL SELECT id, revision_id, CAST(version AS INTEGER), 'enable', CAST(p_enable AS VARCHAR), CAST(enable AS VARCHAR) FROM q WHERE enable IS DISTINCT FROM p_enable
