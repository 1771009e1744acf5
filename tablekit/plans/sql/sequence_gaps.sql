-- Repeats, gaps and restarts in each device's published sequence numbers.
WITH d AS ({dedupe_deliveries}), s AS (
  SELECT device, ts, received_at, TRY_CAST(payload ->> '$.sequence' AS BIGINT) AS seq
  FROM d WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.sequence') IN ('BIGINT', 'UBIGINT')
), p AS (
  SELECT device, ts, seq, lag(seq) OVER (PARTITION BY device ORDER BY ts, received_at, seq) AS prev FROM s
)
SELECT device,
       CASE WHEN seq = prev THEN 'repeat' WHEN seq > prev + 1 THEN 'gap' ELSE 'restart' END AS kind,
       prev AS prev_seq, seq AS next_seq,
       CAST(CASE WHEN seq > prev + 1 THEN seq - prev - 1 ELSE 0 END AS BIGINT) AS missing, ts AS at
FROM p WHERE prev IS NOT NULL AND seq <> prev + 1
