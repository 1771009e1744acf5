-- Employee records that disagree with their latest version.
WITH l AS (
  SELECT * FROM employee_revisions
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, revision_id DESC) = 1
), j AS (
  SELECT coalesce(e.id, l.id) AS id, e.id AS now_id, l.id AS last_id, l.deleted, l.revision_id, concat_ws(',',
    CASE WHEN e.name IS DISTINCT FROM l.name THEN 'name' END,
    CASE WHEN e.gender IS DISTINCT FROM l.gender THEN 'gender' END,
    CASE WHEN e.phone IS DISTINCT FROM l.phone THEN 'phone' END,
    CASE WHEN e.birthday IS DISTINCT FROM l.birthday THEN 'birthday' END,
    CASE WHEN e.department_id IS DISTINCT FROM l.department_id THEN 'department_id' END,
    CASE WHEN e.title_id IS DISTINCT FROM l.title_id THEN 'title_id' END,
    CASE WHEN e.enable IS DISTINCT FROM l.enable THEN 'enable' END) AS differing
  FROM employee e FULL JOIN l ON e.id = l.id
), s AS (
  SELECT *, CASE WHEN last_id IS NULL THEN 'unversioned' WHEN now_id IS NULL AND NOT deleted THEN 'missing'
    WHEN now_id IS NOT NULL AND deleted THEN 'undeleted'
    WHEN now_id IS NOT NULL AND differing <> '' THEN 'changed' END AS status FROM j
)
SELECT id, status, CASE WHEN status = 'changed' THEN string_split(differing, ',') ELSE [] END AS fields, revision_id
FROM s WHERE status IS NOT NULL
