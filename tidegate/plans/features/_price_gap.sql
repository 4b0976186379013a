-- For each row of the enclosing statement's "subject", as of that row's own clock t.
SELECT s.id, avg_price,
       CASE WHEN avg_price > 0 THEN (s.rate - avg_price) / avg_price ELSE 0 END AS arbitrage_flag
FROM subject s,
LATERAL (
    SELECT avg(price) AS avg_price
    FROM (SELECT DISTINCT * FROM trades) x
    WHERE x.symbol = s.withdraw_currency AND x.ts >= s.t - 86400000 AND x.ts < s.t
)
