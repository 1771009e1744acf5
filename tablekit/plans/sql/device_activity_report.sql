-- One health row per device seen in the messages.
WITH reg AS ({device_registry}), kept AS (SELECT device, count(*) AS messages FROM ({dedupe_deliveries}) GROUP BY device),
g AS (
  SELECT device, count(*) FILTER (WHERE kind = 'gap') AS gaps, sum(missing) FILTER (WHERE kind = 'gap') AS missing,
         count(*) FILTER (WHERE kind = 'restart') AS restarts
  FROM ({sequence_gaps}) GROUP BY device
), t AS (
  SELECT device, count(*) AS n, count(*) FILTER (WHERE received_at > ts + INTERVAL 60 SECOND) AS late,
         min(ts) AS first_ts, max(ts) AS last_ts
  FROM device_messages GROUP BY device
)
SELECT t.device, t.device IN (SELECT device FROM reg) AS registered,
       CAST(coalesce(k.messages, 0) AS BIGINT) AS messages, CAST(t.n - coalesce(k.messages, 0) AS BIGINT) AS redeliveries,
       CAST(coalesce(g.gaps, 0) AS BIGINT) AS gaps, CAST(coalesce(g.missing, 0) AS BIGINT) AS missing,
       CAST(coalesce(g.restarts, 0) AS BIGINT) AS restarts, CAST(t.late AS BIGINT) AS late, t.first_ts, t.last_ts
FROM t LEFT JOIN kept k ON t.device = k.device LEFT JOIN g ON t.device = g.device
