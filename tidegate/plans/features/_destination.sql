-- For each row of the enclosing statement's "subject", as of that row's own clock t.
SELECT s.id,
       (SELECT count(DISTINCT user_code) FROM withdrawals
        WHERE address = s.address AND create_at >= s.t - 86400000 AND create_at < s.t)::INTEGER
           AS withdrawal_fan_in,
       (SELECT count(DISTINCT user_code) FROM deposits
        WHERE source_address = s.address AND ts >= s.t - 86400000 AND ts < s.t)::INTEGER
           AS deposit_fan_out,
       coalesce(screened.is_sanctioned, false) AS is_sanctioned,
       coalesce(screened.status, 'PENDING') AS sanctions_status,
       trunc(coalesce(dated.destination_age_hours, 0))::INTEGER AS destination_age_hours,
       coalesce(dated.status, 'PENDING') AS age_status
FROM subject s
LEFT JOIN address_checks screened ON screened.check_kind = 'SANCTIONS'
    AND screened.destination_address = s.address AND screened.chain = s.chain
LEFT JOIN address_checks dated ON dated.check_kind = 'AGE'
    AND dated.destination_address = s.address AND dated.chain = s.chain
