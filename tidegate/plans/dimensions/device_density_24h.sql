SELECT device_id, count(DISTINCT user_code)::INTEGER AS user_count
FROM logins
WHERE device_id IS NOT NULL AND user_code IS NOT NULL
  AND ts >= {{as_of_ms}} - 86400000 AND ts < {{as_of_ms}}
GROUP BY device_id
