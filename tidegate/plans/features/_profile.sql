-- For each row of the enclosing statement's "subject" that has an account.
SELECT s.id, s.user_code::VARCHAR AS user_code, coalesce(s.code, s.id)::VARCHAR AS txn_id,
       amount AS withdrawal_amount,
       CASE WHEN total_balance_sum > 0 THEN amount / total_balance_sum ELSE 1 END
           AS withdrawal_ratio,
       trunc((s.create_at - p.create_at) / 86400000)::INTEGER AS account_maturity,
       coalesce(amount = floor(amount), false) AS is_round_number
FROM subject s
JOIN {{user_profile}} p USING (user_code)
