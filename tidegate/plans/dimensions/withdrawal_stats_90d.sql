SELECT user_code, avg(amount) AS avg_amount,
       CASE WHEN count(*) > 1 AND count(DISTINCT amount) = 1 THEN 0 ELSE stddev_samp(amount) END
           AS stddev_amount
FROM {{_withdrawal_amounts}}
WHERE user_code IS NOT NULL AND amount IS NOT NULL
  AND create_at >= {{as_of_ms}} - 7776000000 AND create_at < {{as_of_ms}}
GROUP BY user_code
