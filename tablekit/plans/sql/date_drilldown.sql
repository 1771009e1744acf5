-- Years, months of 2024 and days of March 2024 with employee counts.
WITH d AS (SELECT CAST(create_time AS DATE) AS d FROM employee WHERE create_time IS NOT NULL)
SELECT 'year' AS level, CAST(date_trunc('year', d) AS DATE) AS value, count(*) AS count FROM d GROUP BY 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', d) AS DATE), count(*) FROM d WHERE year(d) = 2024 GROUP BY 2
UNION ALL
SELECT 'day', d, count(*) FROM d WHERE year(d) = 2024 AND month(d) = 3 GROUP BY 2
