SELECT user_code, sum(coalesce(notional, 0)) AS trade_vol_24h
FROM (SELECT DISTINCT * FROM trades)
WHERE user_code IS NOT NULL AND ts >= {{as_of_ms}} - 86400000 AND ts < {{as_of_ms}}
GROUP BY user_code
