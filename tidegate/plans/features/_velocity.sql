-- For each row of the enclosing statement's "subject", as of that row's own clock t.
SELECT s.id, recent.n::INTEGER AS withdrawals_24h, recent.in_band::INTEGER AS structuring_velocity,
       traded.volume AS trade_vol_24h,
       CASE WHEN s.amount <= 0 THEN 0 ELSE traded.volume / s.amount END AS passthrough_turnover
FROM subject s,
LATERAL (
    SELECT count(*) AS n, count(*) FILTER (w.amount >= 9000 AND w.amount < 10000) AS in_band
    FROM {{_withdrawal_amounts}} w
    WHERE w.user_code = s.user_code AND w.create_at >= s.t - 86400000 AND w.create_at < s.t
) recent,
LATERAL (
    SELECT coalesce(sum(notional), 0) AS volume
    FROM (SELECT DISTINCT * FROM trades) x
    WHERE x.user_code = s.user_code AND x.ts >= s.t - 86400000 AND x.ts < s.t
) traded
