SELECT *, {{as_of_ms}} AS t, false AS is_replay
FROM {{_withdrawal_amounts}}
