SELECT user_code, count(*)::INTEGER AS structuring_count
FROM {{_withdrawal_amounts}}
WHERE user_code IS NOT NULL AND amount >= 9000 AND amount < 10000
  AND create_at >= {{as_of_ms}} - 86400000 AND create_at < {{as_of_ms}}
GROUP BY user_code
