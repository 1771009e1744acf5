-- Request lines and timing-only lines as typed rows.
WITH r AS (
  SELECT log_file, line_no, value,
    regexp_extract(value, '^\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3})\] \[[^\]]*:[0-9]+\] ([A-Za-z]+): 请求: (.*?), method: (.*?), 执行时间: (.*?), 进程信息: (.*?)(, 出现错误: (.*))?$',
                   ['ts', 'level', 'url', 'method', 'dur', 'proc', 'errsep', 'err']) AS m
  FROM request_logs
  WHERE regexp_matches(value, '^\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3})\] \[[^\]]*:[0-9]+\] ([A-Za-z]+): 请求: (.*?), method: (.*?), 执行时间: (.*?), 进程信息: (.*?)(, 出现错误: (.*))?$')
)
SELECT log_file, line_no, strptime(m.ts, '%Y-%m-%d %H:%M:%S,%g') AS ts, m.level, m.url,
       split_part(m.url, '?', 1) AS path, m.method, TRY_CAST(m.dur AS DOUBLE) AS duration,
       CASE WHEN contains(m.proc, '-') THEN regexp_extract(m.proc, '^(.*)-[^-]*$', 1) END AS host,
       CASE WHEN contains(m.proc, '-') THEN TRY_CAST(regexp_extract(m.proc, '-([^-]*)$', 1) AS INTEGER) END AS pid,
       CASE WHEN m.errsep <> '' THEN m.err END AS error
FROM r
UNION ALL
SELECT log_file, line_no, NULL, 'INFO', NULL, NULL, NULL,
       TRY_CAST(regexp_extract(value, '^INFO:root:request during: (.*)$', 1) AS DOUBLE), NULL, NULL, NULL
FROM request_logs WHERE regexp_matches(value, '^INFO:root:request during: (.*)$')
