-- Registry addresses as integers, invalid ones flagged.
WITH o AS (
  SELECT change_id, ip,
    regexp_full_match(ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}') AS valid
  FROM registry_changes WHERE ip IS NOT NULL
)
SELECT change_id, ip,
  CASE WHEN valid THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
                     + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS ip_num,
  valid
FROM o
