-- The report's groups as text cells; on a shared row key the later grain wins.
WITH r AS (
  SELECT year, area, CAST(value AS BIGINT) AS value FROM ({parse_reading_lines}) WHERE status = 'ok'
), g AS (
  SELECT GROUPING(year, area) AS gid, year, area, count(*) AS n,
         max(value) AS mx, min(value) AS mn, sum(value) AS total
  FROM r GROUP BY CUBE (year, area) HAVING count(*) > 0
), k AS (
  SELECT CASE gid WHEN 3 THEN 'all' WHEN 1 THEN CAST(year AS VARCHAR) WHEN 2 THEN area
                  ELSE CAST(year AS VARCHAR) || ',' || area END AS row_key,
         CASE gid WHEN 3 THEN 0 WHEN 1 THEN 1 WHEN 2 THEN 2 ELSE 3 END AS rnk,
         mx, mn, mx - mn AS sub,
         CASE WHEN total >= 0 THEN total // n ELSE -((-total) // n) END AS avg_t,
         total, n
  FROM g
), w AS (
  SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY rnk DESC) = 1
)
SELECT row_key, 'stat' AS family, 'max' AS qualifier, CAST(mx AS VARCHAR) AS value FROM w
UNION ALL SELECT row_key, 'stat', 'min', CAST(mn AS VARCHAR) FROM w
UNION ALL SELECT row_key, 'stat', 'sub', CAST(sub AS VARCHAR) FROM w
UNION ALL SELECT row_key, 'stat', 'avg', CAST(avg_t AS VARCHAR) FROM w
