SELECT timezone('UTC', epoch_ms((floor(create_at / 21600000)::BIGINT - back) * 21600000))
           AS window_start,
       address, count(DISTINCT user_code) AS n_users, count(DISTINCT id) AS n_withdrawals
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM withdrawals)
WHERE user_code IS NOT NULL AND create_at IS NOT NULL AND address <> ''
GROUP BY window_start, address
HAVING n_users >= 3
