-- Every usable value of each area and year, ascending, repeats kept.
SELECT area, year, list_sort(list(value)) AS "values"
FROM ({parse_reading_lines}) WHERE status = 'ok'
GROUP BY area, year
