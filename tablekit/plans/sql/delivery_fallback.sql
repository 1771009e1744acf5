-- Messages whose first delivery attempt failed, with the channel to fall back to.
WITH f AS (
  SELECT * FROM delivery_attempts WHERE attempt_no = 1
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY attempted_at, attempt_id) = 1
)
SELECT message_id, recipient, channel AS first_channel, errcode,
       CASE channel WHEN 'custom' THEN 'template' ELSE 'custom' END AS fallback_channel,
       message_id IN (SELECT message_id FROM delivery_attempts WHERE attempt_no = 2) AS fallback_logged
FROM f
WHERE (channel = 'custom' AND coalesce(errcode = 40051, false))
   OR (channel = 'template' AND NOT coalesce(errcode = 0, false))
