-- Each user's distinct identifiers, with the number of users who share each.
SELECT *, count(*) OVER (PARTITION BY kind, identifier) AS n_users
FROM (
    SELECT user_code, 'device' AS kind, device_id AS identifier FROM logins
    UNION SELECT user_code, 'ip', ip FROM logins
    UNION SELECT user_code, 'address', address FROM withdrawals
)
WHERE user_code IS NOT NULL AND identifier <> ''
