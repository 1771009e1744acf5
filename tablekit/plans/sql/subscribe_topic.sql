-- Messages on topics matching test/+, with message and sequence decoded.
SELECT device, topic, ts, received_at,
  CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.message') = 'VARCHAR' THEN payload ->> '$.message' END AS message,
  CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.sequence') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(payload ->> '$.sequence' AS BIGINT) END AS sequence
FROM device_messages WHERE regexp_full_match(topic, 'test/[^/]*', 's')
