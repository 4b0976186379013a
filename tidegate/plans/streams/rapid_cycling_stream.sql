SELECT w.id, w.user_code, count(*) AS n_deposits, sum(coalesce(d.amount, 0)) AS deposited,
       arg_max(d.id, (d.ts, d.id)) AS last_deposit_id, min(w.create_at - d.ts) AS gap_ms
FROM (SELECT DISTINCT * FROM withdrawals) w
JOIN (SELECT DISTINCT * FROM deposits) d
    ON d.user_code = w.user_code AND w.create_at - d.ts BETWEEN 0 AND 300000
GROUP BY w.id, w.user_code
