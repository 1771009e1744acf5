-- Bracketed local log times read in America/Ensenada and converted to UTC.
SELECT log_file, line_no, strptime(regexp_extract(value, '^\[([^\]]*)\]', 1), '%Y-%m-%d %H:%M:%S,%g') AS local_time,
       timezone('America/Ensenada', strptime(regexp_extract(value, '^\[([^\]]*)\]', 1), '%Y-%m-%d %H:%M:%S,%g')) AS utc_time
FROM request_logs
WHERE regexp_matches(value, '^\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}\]')
