SELECT ip, count(DISTINCT user_code)::INTEGER AS distinct_users_24h
FROM logins
WHERE ip IS NOT NULL AND user_code IS NOT NULL
  AND ts >= {{as_of_ms}} - 86400000 AND ts < {{as_of_ms}}
GROUP BY ip
