-- The four-grain report over all landed lines, however they arrived.
WITH r AS (
  SELECT year, area, CAST(value AS BIGINT) AS value FROM ({parse_reading_lines}) WHERE status = 'ok'
), g AS (
  SELECT GROUPING(year, area) AS gid, year, area, count(*) AS n,
         max(value) AS max_value, min(value) AS min_value, sum(value) AS total
  FROM r GROUP BY CUBE (year, area) HAVING count(*) > 0
)
SELECT CASE gid WHEN 0 THEN 'year_area' WHEN 1 THEN 'year' WHEN 2 THEN 'area' ELSE 'all' END AS grain,
       CAST(year AS INTEGER) AS year, area, CAST(n AS BIGINT) AS n,
       max_value, min_value, max_value - min_value AS range_value,
       CAST(total AS DOUBLE) / n AS avg_value
FROM g
