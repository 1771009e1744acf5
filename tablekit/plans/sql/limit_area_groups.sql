-- Area statistics of the first 100 areas in binary text order.
SELECT area, n, max_value, min_value, range_value, avg_value
FROM ({temperature_report}) WHERE grain = 'area'
ORDER BY area COLLATE "binary" LIMIT 100
