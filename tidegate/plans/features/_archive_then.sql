SELECT *, create_at AS t, true AS is_replay
FROM {{_withdrawal_amounts}}
