-- Occurrences of each comma-separated token over all lines.
SELECT token, count(*) AS count
FROM (SELECT unnest(string_split(line, ',')) AS token FROM temperature_lines)
GROUP BY token
