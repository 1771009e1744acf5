-- Registered devices after folding the change log.
WITH w AS (SELECT max(change_id) AS wipe FROM registry_changes WHERE op = 'delete_all'),
c AS (
  SELECT r.* FROM registry_changes r, w
  WHERE r.op IN ('create', 'delete') AND r.device IS NOT NULL AND (w.wipe IS NULL OR r.change_id > w.wipe)
),
d AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY device ORDER BY change_id DESC) = 1)
SELECT device, change_id AS created_change_id, ts AS created_at, thing_type, ip FROM d WHERE op = 'create'
