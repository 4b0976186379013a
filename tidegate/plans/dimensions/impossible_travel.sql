SELECT user_code, too_fast AS is_impossible_travel, distance_km,
       (SELECT max(create_at) FROM withdrawals w
        WHERE w.user_code = j.user_code AND create_at <= {{as_of_ms}}) AS last_withdraw_event
FROM {{_journeys}} j
WHERE ts <= {{as_of_ms}}
QUALIFY row_number() OVER (PARTITION BY user_code ORDER BY ts DESC, id DESC) = 1
