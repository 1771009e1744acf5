-- Every distinct employee version with its place and validity.
WITH r AS (SELECT DISTINCT * FROM employee_revisions), n AS (
  SELECT r.*, row_number() OVER w AS version, count(*) OVER (PARTITION BY id) AS versions,
         lead(ts) OVER w AS valid_to
  FROM r WINDOW w AS (PARTITION BY id ORDER BY ts, revision_id)
)
SELECT id, revision_id, CAST(version AS INTEGER) AS version, CAST(versions AS INTEGER) AS versions,
       ts, valid_to, user_name, comment, deleted, (version = versions AND NOT deleted) AS is_current
FROM n
