-- Messages per month and first channel by how their delivery ended.
WITH a AS (
  SELECT *, CASE channel WHEN 'custom' THEN coalesce(errcode = 40051, false)
                         WHEN 'template' THEN NOT coalesce(errcode = 0, false) ELSE false END AS failed
  FROM delivery_attempts
), f AS (
  SELECT * FROM a WHERE attempt_no = 1
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY attempted_at, attempt_id) = 1
), s AS (
  SELECT message_id, bool_or(NOT failed) AS saved FROM a WHERE attempt_no = 2 GROUP BY message_id
)
SELECT CAST(date_trunc('month', f.attempted_at) AS DATE) AS month, f.channel AS first_channel, count(*) AS messages,
       count(*) FILTER (NOT f.failed) AS first_ok,
       count(*) FILTER (f.failed AND s.saved) AS rescued,
       count(*) FILTER (f.failed AND NOT s.saved) AS lost,
       count(*) FILTER (f.failed AND s.saved IS NULL) AS not_retried
FROM f LEFT JOIN s USING (message_id) GROUP BY ALL
