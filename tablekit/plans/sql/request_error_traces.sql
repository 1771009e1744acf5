-- Failed requests with the traceback lines that follow them.
WITH l AS (
  SELECT *, (value = '' OR starts_with(value, '[') OR starts_with(value, 'INFO:') OR starts_with(value, 'WARNING:')
             OR starts_with(value, 'ERROR:')) AS stop
  FROM request_logs
), a AS (
  SELECT *, max(CASE WHEN stop THEN line_no END) OVER (PARTITION BY log_file ORDER BY line_no) AS anchor FROM l
), t AS (
  SELECT log_file, anchor AS line_no, count(*) AS n, string_agg(value, chr(10) ORDER BY line_no) AS tb,
         arg_max(value, line_no) AS last_line
  FROM a WHERE NOT stop AND anchor IS NOT NULL GROUP BY log_file, anchor
)
SELECT e.log_file, e.line_no, e.url, e.error, CAST(coalesce(t.n, 0) AS INTEGER) AS traceback_lines, t.tb AS traceback,
       split_part(t.last_line, ':', 1) AS exception
FROM ({parse_request_logs}) e LEFT JOIN t ON e.log_file = t.log_file AND e.line_no = t.line_no
WHERE e.error IS NOT NULL
