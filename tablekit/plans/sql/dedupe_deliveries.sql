-- One row per publish: its first arrival.
SELECT device, topic, payload, ts, min(received_at) AS received_at
FROM device_messages GROUP BY device, topic, payload, ts
