WITH unparsed AS {{_last_change_per_id}}
SELECT timezone('UTC', date_trunc('hour', epoch_ms(create_at))) AS hour_start, withdraw_currency,
       count(*) AS n_withdrawals, sum(coalesce(amount, 0)) AS total_amount
FROM {{_with_amounts}}
WHERE op <> 'DELETE' AND create_at IS NOT NULL AND withdraw_currency IS NOT NULL
GROUP BY hour_start, withdraw_currency
