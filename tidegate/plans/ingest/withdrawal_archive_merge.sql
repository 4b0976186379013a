WITH winners AS {{_last_change_per_id}}
SELECT DISTINCT *, NULL::BIGINT AS last_offset
FROM withdrawals
WHERE id NOT IN (SELECT id FROM winners)
UNION ALL
SELECT id, code, user_code, create_at, withdraw_amount, address, withdraw_currency, exchange_rate,
       chain, msg_offset
FROM winners
WHERE op <> 'DELETE'
