SELECT symbol, avg(price) AS avg_price
FROM (SELECT DISTINCT * FROM trades)
WHERE symbol IS NOT NULL AND price IS NOT NULL
  AND ts >= {{as_of_ms}} - 86400000 AND ts < {{as_of_ms}}
GROUP BY symbol
