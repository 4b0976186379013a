SELECT user_code, create_at, list_sum([held.balance FOR held IN balances]) AS total_balance_sum
FROM accounts
