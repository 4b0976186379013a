WITH gaps AS (
    SELECT user_code, create_at, amount,
           create_at - lag(create_at) OVER (PARTITION BY user_code ORDER BY create_at) AS gap_ms
    FROM {{_withdrawal_amounts}}
    WHERE user_code IS NOT NULL AND create_at IS NOT NULL AND amount >= 9000 AND amount < 10000
), numbered AS (
    SELECT *, count(*) FILTER (gap_ms > 86400000) OVER (PARTITION BY user_code ORDER BY create_at)
                  AS episode
    FROM gaps
)
SELECT user_code, min(create_at) AS first_ms, max(create_at) AS last_ms, count(*) AS n_withdrawals,
       sum(amount) AS total_amount
FROM numbered
GROUP BY user_code, episode
HAVING count(*) >= 3
