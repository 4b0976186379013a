SELECT user_code, ip AS last_ip, device_id AS last_device_id, session_risk_score, is_root,
       is_emulator,
       count(device_id) OVER (PARTITION BY user_code, device_id) = 1 AS is_new_device,
       count(ip) OVER (PARTITION BY user_code, ip) = 1 AS is_new_ip
FROM (SELECT DISTINCT * FROM logins)
WHERE user_code IS NOT NULL AND ts <= {{as_of_ms}}
QUALIFY row_number() OVER (PARTITION BY user_code ORDER BY ts DESC, id DESC) = 1
