-- Each device's 90 newest messages.
SELECT device, CAST(rank AS INTEGER) AS rank, topic, payload, ts, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY device ORDER BY ts DESC, received_at DESC, topic, payload) AS rank
  FROM device_messages
) WHERE rank <= 90
