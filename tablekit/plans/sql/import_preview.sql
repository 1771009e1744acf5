-- Dry run of every import row: new, update or error, with changed fields and errors.
WITH t AS (
  SELECT batch_id, row_no, name,
         regexp_replace(id, '^[ \t\r\n\v\f]+|[ \t\r\n\v\f]+$', '', 'g') AS id_t,
         regexp_replace(money, '^[ \t\r\n\v\f]+|[ \t\r\n\v\f]+$', '', 'g') AS money_t,
         regexp_replace(type, '^[ \t\r\n\v\f]+|[ \t\r\n\v\f]+$', '', 'g') AS type_t
  FROM ledger_import
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(id_t, '[+-]?[0-9]+') THEN TRY_CAST(id_t AS BIGINT) END AS pid,
    CASE WHEN regexp_full_match(money_t, '[+-]?[0-9]{1,7}(\.[0-9]{1,2})?') THEN CAST(money_t AS DECIMAL(9,2)) END AS pmoney,
    CASE WHEN type_t IN ('0', '1') THEN CAST(type_t AS INTEGER) END AS ptype,
    (id_t IS NULL OR id_t = '') AS blank
  FROM t
), e AS (
  SELECT p.*, list_filter([
      CASE WHEN NOT blank AND pid IS NULL THEN 'id' END,
      CASE WHEN pmoney IS NULL THEN 'money' END,
      CASE WHEN ptype IS NULL THEN 'type' END,
      CASE WHEN name IS NULL OR NOT regexp_matches(name, '[^ ]') OR length(name) > 128 THEN 'name' END,
      CASE WHEN pid IS NOT NULL AND count(*) OVER (PARTITION BY batch_id, pid) > 1 THEN 'duplicate_id' END
    ], lambda x: x IS NOT NULL) AS errors
  FROM p
)
SELECT e.batch_id, e.row_no, e.pid AS id,
  CASE WHEN len(errors) > 0 THEN 'error' WHEN blank OR l.id IS NULL THEN 'new' ELSE 'update' END AS action,
  CASE WHEN len(errors) = 0 AND NOT blank AND l.id IS NOT NULL THEN list_filter([
      CASE WHEN e.name IS DISTINCT FROM l.name THEN 'name' END,
      CASE WHEN e.pmoney IS DISTINCT FROM l.money THEN 'money' END,
      CASE WHEN e.ptype IS DISTINCT FROM l.type THEN 'type' END], lambda x: x IS NOT NULL)
    ELSE []::VARCHAR[] END AS changed,
  errors
FROM e LEFT JOIN ledger l ON e.pid = l.id
