-- Four grains over the readings table; null values count out; means truncated toward zero.
WITH r AS (SELECT year, area, CAST(value AS BIGINT) AS value FROM ({readings_table_rows})),
g AS (
  SELECT GROUPING(year, area) AS gid, year, area, count(value) AS n,
         max(value) AS max_value, min(value) AS min_value, sum(value) AS total
  FROM r GROUP BY CUBE (year, area) HAVING count(*) > 0
)
SELECT CASE gid WHEN 0 THEN 'year_area' WHEN 1 THEN 'year' WHEN 2 THEN 'area' ELSE 'all' END AS grain,
       CAST(year AS INTEGER) AS year, area, CAST(n AS BIGINT) AS n,
       max_value, min_value, max_value - min_value AS range_value,
       CAST(CASE WHEN n = 0 THEN NULL WHEN total >= 0 THEN total // n ELSE -((-total) // n) END AS BIGINT) AS avg_trunc
FROM g
