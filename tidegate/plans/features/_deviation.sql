-- For each row of the enclosing statement's "subject", as of that row's own clock t.
SELECT s.id, past.*,
       CASE WHEN stddev_amount <> 0 THEN (s.amount - avg_amount) / stddev_amount ELSE 0 END
           AS withdrawal_deviation
FROM subject s,
LATERAL (
    SELECT count(w.amount) AS n_baseline, avg(w.amount) AS avg_amount,
           CASE WHEN count(w.amount) > 1 AND min(w.amount) = max(w.amount) THEN 0
                ELSE stddev_samp(w.amount) END AS stddev_amount
    FROM {{_withdrawal_amounts}} w
    WHERE w.user_code = s.user_code AND w.create_at >= s.t - 7776000000 AND w.create_at < s.t
) past
