-- Messages of registered devices.
SELECT m.* FROM device_messages m WHERE m.device IN (SELECT device FROM ({device_registry}))
