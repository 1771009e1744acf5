-- Each landed file with its base name, line count and size in bytes.
SELECT path, regexp_replace(path, '^.*/', '') AS name, count(*) AS lines,
       CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes
FROM temperature_lines GROUP BY path
