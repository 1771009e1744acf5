-- Requests, errors and durations per path and method.
SELECT path, method, count(*) AS requests, count(error) AS errors,
       max(duration) AS max_duration, min(duration) AS min_duration, avg(duration) AS avg_duration
FROM ({parse_request_logs}) WHERE path IS NOT NULL GROUP BY path, method
