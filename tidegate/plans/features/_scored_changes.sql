-- The features of the winners among the enclosing statement's "changes", unless they are deletes.
WITH winners AS (
    SELECT * FROM changes
    WHERE coalesce(code, id) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_code, coalesce(code, id) ORDER BY msg_offset DESC, row_pos DESC) = 1
), subject AS (
    WITH unparsed AS (SELECT * FROM winners WHERE op <> 'DELETE')
    -- Ids may repeat or be null in the log, so the rows are numbered afresh.
    SELECT * REPLACE (coalesce(code, id) AS code,
                      row_number() OVER (ORDER BY msg_offset, row_pos) AS id),
           {{as_of_ms}} AS t, false AS is_replay
    FROM {{_with_amounts}}
)
SELECT * EXCLUDE (id) FROM {{_risk_columns}}
