SELECT ip,
       count(DISTINCT user_code) FILTER (ts - create_at < 604800000) / count(DISTINCT user_code)
           AS cluster_newness_ratio
FROM logins
LEFT JOIN accounts USING (user_code)
WHERE ip IS NOT NULL AND user_code IS NOT NULL
  AND ts >= {{as_of_ms}} - 86400000 AND ts < {{as_of_ms}}
GROUP BY ip
