WITH unfamiliar AS (
    SELECT * FROM (SELECT DISTINCT * FROM logins)
    WHERE user_code IS NOT NULL AND ts IS NOT NULL
    QUALIFY device_id <> ''
        AND row_number() OVER (PARTITION BY user_code, device_id ORDER BY ts, id) = 1
        AND row_number() OVER (PARTITION BY user_code ORDER BY ts, id) > 1
), first_payments AS (
    SELECT * FROM withdrawals
    WHERE user_code IS NOT NULL AND create_at IS NOT NULL AND address <> ''
    QUALIFY row_number() OVER (PARTITION BY user_code, address ORDER BY create_at, id) = 1
)
SELECT w.id, w.user_code, w.address, l.id AS login_id, l.device_id, w.create_at - l.ts AS gap_ms
FROM first_payments w
JOIN unfamiliar l ON l.user_code = w.user_code AND w.create_at - l.ts BETWEEN 0 AND 3600000
QUALIFY row_number() OVER (PARTITION BY w.id ORDER BY l.ts DESC, l.id DESC) = 1
