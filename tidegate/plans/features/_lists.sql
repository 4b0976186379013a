-- For each row of the enclosing statement's "subject", as of that row's own clock t.
WITH parties AS (
    SELECT id, s.t, s.is_replay,
           unnest(['USER_CODE', 'DESTINATION_ADDRESS', 'IP_ADDRESS']) AS kind,
           unnest([user_code::VARCHAR, address, last_ip]) AS party
    FROM subject s
    JOIN {{_session}} USING (id)
)
SELECT id,
       bool_or(kind = 'USER_CODE' AND list_name = 'WHITE') IS TRUE AS user_whitelisted,
       bool_or(kind = 'DESTINATION_ADDRESS' AND list_name = 'WHITE') IS TRUE AS address_whitelisted,
       bool_or(kind = 'USER_CODE' AND list_name = 'BLACK') IS TRUE AS user_blacklisted,
       bool_or(kind = 'DESTINATION_ADDRESS' AND list_name = 'BLACK') IS TRUE AS address_blacklisted,
       bool_or(kind = 'IP_ADDRESS' AND list_name = 'BLACK') IS TRUE AS ip_blacklisted,
       bool_or(kind = 'USER_CODE' AND list_name = 'GREY') IS TRUE AS user_greylisted,
       bool_or(kind = 'DESTINATION_ADDRESS' AND list_name = 'GREY') IS TRUE AS address_greylisted,
       bool_or(kind = 'IP_ADDRESS' AND list_name = 'GREY') IS TRUE AS ip_greylisted
FROM parties
LEFT JOIN control_lists ON entity_type = kind AND entity_value = party AND status = 'ACTIVE'
    AND (expires_at IS NULL OR epoch_us(expires_at) > t * 1000)
    AND (NOT is_replay OR created_at IS NULL OR epoch_us(created_at) <= t * 1000)
GROUP BY id
