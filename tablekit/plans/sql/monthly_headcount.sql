-- Employees on record in each department at the start of every month (UTC).
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(ts)), date_trunc('month', max(ts)), INTERVAL 1 MONTH)) AS month
  FROM employee_revisions
),
l AS (
  SELECT month, r.* FROM months JOIN employee_revisions r ON r.ts <= month
  QUALIFY row_number() OVER (PARTITION BY month, id ORDER BY ts DESC, revision_id DESC) = 1
)
SELECT month, department_id, count(*) AS employees FROM l WHERE NOT deleted AND id IS NOT NULL GROUP BY ALL
