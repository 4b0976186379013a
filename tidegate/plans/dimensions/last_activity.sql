SELECT user_code,
       max(ts) FILTER (kind = 'deposit') AS last_deposit_ts,
       max(ts) FILTER (kind = 'trade') AS last_trade_ts,
       max(ts) FILTER (kind = 'login') AS last_login_ts
FROM (
    SELECT user_code, ts, 'deposit' AS kind FROM deposits
    UNION ALL SELECT user_code, ts, 'trade' FROM trades
    UNION ALL SELECT user_code, ts, 'login' FROM logins
)
WHERE user_code IS NOT NULL AND ts <= {{as_of_ms}}
GROUP BY user_code
