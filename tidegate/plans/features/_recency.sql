-- For each row of the enclosing statement's "subject", as of that row's own clock t.
SELECT id, last_deposit_ts, last_trade_ts, last_login_ts,
       CASE WHEN last_deposit_ts IS NULL THEN 99999 ELSE (create_at - last_deposit_ts) / 3600000 END
           AS hours_since_fiat_deposit,
       coalesce(create_at - last_deposit_ts BETWEEN 0 AND 300000, false) AS rapid_cycling,
       CASE WHEN last_login_ts IS NULL OR create_at <= last_login_ts THEN 999999
            ELSE (create_at - last_login_ts) // 60000 END::INTEGER AS time_since_user_login
FROM (
    SELECT id, create_at,
           (SELECT max(ts) FROM deposits WHERE user_code = s.user_code AND ts <= s.t)
               AS last_deposit_ts,
           (SELECT max(ts) FROM trades WHERE user_code = s.user_code AND ts <= s.t)
               AS last_trade_ts,
           (SELECT max(ts) FROM logins WHERE user_code = s.user_code AND ts <= s.t)
               AS last_login_ts
    FROM subject s
)
