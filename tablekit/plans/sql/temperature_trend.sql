-- Least-squares slope of yearly means per area and type, per decade.
WITH m AS (
  SELECT area, type, year, avg(value) AS mean FROM ({parse_reading_lines})
  WHERE status = 'ok' AND year BETWEEN 1000 AND 9999 AND value BETWEEN -1000 AND 1000 GROUP BY ALL
), t AS (
  SELECT area, type, CAST(count(*) AS INTEGER) AS years, CAST(min(year) AS INTEGER) AS first_year,
    CAST(max(year) AS INTEGER) AS last_year, 10 * regr_slope(mean, year) AS slope
  FROM m GROUP BY ALL
)
SELECT area, type, years, first_year, last_year,
  CASE WHEN years > 1 THEN CASE WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END END AS trend FROM t
