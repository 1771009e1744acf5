-- Payloads that are JSON objects, with message, sequence and msg of the declared JSON types.
SELECT device, ts, received_at,
  CASE WHEN json_type(payload, '$.message') = 'VARCHAR' THEN payload ->> '$.message' END AS message,
  CASE WHEN json_type(payload, '$.sequence') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(payload ->> '$.sequence' AS BIGINT) END AS sequence,
  CASE WHEN json_type(payload, '$.msg') = 'VARCHAR' THEN payload ->> '$.msg' END AS msg
FROM device_messages
WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
