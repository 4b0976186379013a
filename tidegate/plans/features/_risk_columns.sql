-- For each row of the enclosing statement's "subject", as of that row's own clock t.
SELECT id, p.user_code, txn_id, deposit_fan_out, withdrawal_fan_in, ip_density, device_density,
       cluster_newness_ratio, is_new_device, is_new_ip, is_impossible_travel,
       NULL::DOUBLE AS time_since_critical_event, withdrawal_ratio, session_risk_score,
       is_sanctioned, NULL::DOUBLE AS kyc_limit_utilization, 0 AS source_risk_score,
       destination_age_hours, passthrough_turnover, structuring_velocity, account_maturity,
       is_round_number, NULL::DOUBLE AS abnormal_pnl, NULL::DOUBLE AS days_since_whitelist_add,
       hours_since_fiat_deposit, arbitrage_flag, timezone('UTC', epoch_ms(s.t)) AS update_time,
       address AS destination_address, withdrawal_deviation, rapid_cycling, time_since_user_login,
       withdrawal_amount, sanctions_status, age_status, user_whitelisted, address_whitelisted,
       user_blacklisted, address_blacklisted, ip_blacklisted, user_greylisted, address_greylisted,
       ip_greylisted, withdraw_currency, chain
FROM subject s
JOIN {{_profile}} p USING (id)
JOIN {{_velocity}} USING (id)
JOIN {{_deviation}} USING (id)
JOIN {{_price_gap}} USING (id)
JOIN {{_recency}} USING (id)
JOIN {{_session}} USING (id)
JOIN {{_crowding}} USING (id)
JOIN {{_destination}} USING (id)
JOIN {{_lists}} USING (id)
