-- The rows of the enclosing statement's "unparsed", with their amount and rate as numbers.
SELECT *,
       CASE WHEN regexp_full_match(withdraw_amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(withdraw_amount AS DOUBLE))
            THEN TRY_CAST(withdraw_amount AS DOUBLE) END AS amount,
       CASE WHEN regexp_full_match(exchange_rate, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(exchange_rate AS DOUBLE))
            THEN TRY_CAST(exchange_rate AS DOUBLE) END AS rate
FROM unparsed
