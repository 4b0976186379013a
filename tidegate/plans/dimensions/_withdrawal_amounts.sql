WITH unparsed AS (SELECT DISTINCT * FROM withdrawals)
SELECT * FROM {{_with_amounts}}
