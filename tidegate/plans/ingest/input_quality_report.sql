WITH activity AS (
    SELECT 'withdrawals' AS table_name, id, user_code, create_at AS ts FROM withdrawals
    UNION ALL SELECT 'logins', id, user_code, ts FROM logins
    UNION ALL SELECT 'deposits', id, user_code, ts FROM deposits
    UNION ALL SELECT 'trades', id, user_code, ts FROM trades
)
SELECT table_name,
       count(id) AS n_rows,
       count(id) - count(DISTINCT id) AS n_repeats,
       count(DISTINCT id) FILTER (r.user_code IS NULL) AS n_no_user,
       count(DISTINCT id) FILTER (ts IS NULL) AS n_no_time,
       count(DISTINCT id) FILTER (ts > {{as_of_ms}}) AS n_future,
       count(DISTINCT id) FILTER (r.user_code IS NOT NULL AND a.user_code IS NULL)
           AS n_unknown_user,
       count(DISTINCT id) FILTER (ts < a.create_at) AS n_before_signup
FROM (VALUES ('withdrawals'), ('logins'), ('deposits'), ('trades')) AS names(table_name)
LEFT JOIN activity r USING (table_name)
LEFT JOIN accounts a ON a.user_code = r.user_code
GROUP BY table_name
