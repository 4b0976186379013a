WITH conflicts AS (
    SELECT entity_type, entity_value,
           bool_or(list_name = 'BLACK') AS on_blacklist, bool_or(list_name = 'GREY') AS on_greylist
    FROM control_lists
    WHERE status = 'ACTIVE' AND (expires_at IS NULL OR epoch_us(expires_at) > {{as_of_ms}} * 1000)
      AND entity_type IN ('USER_CODE', 'DESTINATION_ADDRESS')
    GROUP BY entity_type, entity_value
    HAVING bool_or(list_name = 'WHITE') AND (on_blacklist OR on_greylist)
)
SELECT c.*, count(DISTINCT w.id) AS n_withdrawals, max(w.create_at) AS last_withdrawal
FROM conflicts c
LEFT JOIN withdrawals w
    ON c.entity_value = if(c.entity_type = 'USER_CODE', w.user_code::VARCHAR, w.address)
GROUP BY ALL
