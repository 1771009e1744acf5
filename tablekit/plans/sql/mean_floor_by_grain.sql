-- Floored integer means per year, per area and per year and area.
WITH r AS (
  SELECT year, area, CAST(value AS BIGINT) AS value FROM ({parse_reading_lines}) WHERE status = 'ok'
), g AS (
  SELECT GROUPING(year, area) AS gid, year, area, count(*) AS n, sum(value) AS total
  FROM r GROUP BY GROUPING SETS ((year), (area), (year, area))
)
SELECT CASE gid WHEN 0 THEN 'year_area' WHEN 1 THEN 'year' ELSE 'area' END AS grain,
       CAST(year AS INTEGER) AS year, area, CAST(n AS BIGINT) AS n,
       CAST(floor(CAST(total AS HUGEINT) / n) AS BIGINT) AS mean_floor
FROM g
