-- Registered, first-arrival messages with decoded payloads and their day.
WITH d AS (
  SELECT device, topic, payload, ts, received_at, CAST(timezone('UTC', ts) AS DATE) AS day,
         coalesce(payload IS NOT NULL AND json_valid(payload) AND try(json_type(payload)) = 'OBJECT', false) AS valid
  FROM (SELECT device, topic, payload, ts, min(received_at) AS received_at FROM ({registered_only})
        GROUP BY device, topic, payload, ts)
)
SELECT device, topic, payload, ts, received_at, day,
  CASE WHEN try(json_type(payload, '$.message')) = 'VARCHAR' THEN try(payload ->> '$.message') END AS message,
  CASE WHEN try(json_type(payload, '$.sequence')) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(try(payload ->> '$.sequence') AS BIGINT) END AS sequence,
  CASE WHEN try(json_type(payload, '$.msg')) = 'VARCHAR' THEN try(payload ->> '$.msg') END AS msg,
  valid
FROM d WHERE valid
UNION ALL
SELECT device, topic, payload, ts, received_at, day, NULL, NULL, NULL, valid FROM d WHERE NOT valid
