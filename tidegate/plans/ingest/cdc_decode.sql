WITH messages AS (
    SELECT msg_offset, received_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS message
    FROM withdraw_cdc
), elements AS (
    SELECT msg_offset, received_at, message ->> 'type' AS op,
           unnest(json_extract(message, '$.data[*]')) AS element,
           generate_subscripts(json_extract(message, '$.data[*]'), 1) - 1 AS row_pos
    FROM messages
)
SELECT msg_offset, row_pos::INTEGER AS row_pos, op, received_at,
       CASE WHEN regexp_full_match(element ->> 'id', '[+-]?\d+')
            THEN TRY_CAST(element ->> 'id' AS BIGINT) END AS id,
       CASE WHEN regexp_full_match(element ->> 'code', '[+-]?\d+')
            THEN TRY_CAST(element ->> 'code' AS BIGINT) END AS code,
       CASE WHEN regexp_full_match(element ->> 'user_code', '[+-]?\d+')
            THEN TRY_CAST(element ->> 'user_code' AS BIGINT) END AS user_code,
       CASE WHEN regexp_full_match(element ->> 'create_at', '[+-]?\d+')
            THEN TRY_CAST(element ->> 'create_at' AS BIGINT) END AS create_at,
       element ->> 'withdraw_amount' AS withdraw_amount,
       element ->> 'address' AS address,
       element ->> 'withdraw_currency' AS withdraw_currency,
       element ->> 'exchange_rate' AS exchange_rate,
       element ->> 'chain' AS chain
FROM elements
WHERE op IN ('INSERT', 'UPDATE', 'DELETE') AND json_type(element) = 'OBJECT'
