-- Requests, errors, durations and active period per serving process.
SELECT host, pid, count(*) AS requests, count(error) AS errors,
       max(duration) AS max_duration, min(duration) AS min_duration, avg(duration) AS avg_duration,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ({parse_request_logs}) WHERE host IS NOT NULL GROUP BY host, pid
