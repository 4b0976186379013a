SELECT user_code, kind, device_or_ip, min(ts) AS first_ms, max(ts) AS last_ms,
       count(DISTINCT id) AS n_logins
FROM (
    SELECT id, user_code, ts, 'DEVICE' AS kind, device_id AS device_or_ip FROM logins
    UNION ALL SELECT id, user_code, ts, 'IP', ip FROM logins
)
WHERE user_code IS NOT NULL AND ts IS NOT NULL AND device_or_ip IS NOT NULL
GROUP BY user_code, kind, device_or_ip
