SELECT id, user_code, address, withdraw_currency, amount,
       count(*) OVER earlier AS n_earlier, max(amount) OVER earlier AS earlier_max
FROM {{_withdrawal_amounts}}
WHERE user_code IS NOT NULL AND create_at IS NOT NULL AND withdraw_currency IS NOT NULL
  AND address <> '' AND amount > 0
WINDOW earlier AS (
    PARTITION BY user_code, withdraw_currency ORDER BY create_at, id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY row_number() OVER (PARTITION BY user_code, address ORDER BY create_at, id) = 1
    AND n_earlier >= 3 AND amount > 2 * earlier_max
