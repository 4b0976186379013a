WITH flagged AS (
    SELECT destination_address, chain,
           translate(trim(destination_address, ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM address_checks
    WHERE check_kind = 'SANCTIONS' AND is_sanctioned
), transfers AS (
    SELECT 'OUT' AS direction, id, user_code, address, create_at AS event_ms,
           NOT EXISTS (FROM flagged WHERE destination_address = w.address AND chain = w.chain)
               AS missed_by_lookup
    FROM withdrawals w
    UNION
    SELECT 'IN', id, user_code, source_address, ts, NULL FROM deposits
)
SELECT * FROM transfers
WHERE translate(trim(address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
      IN (SELECT folded FROM flagged)
