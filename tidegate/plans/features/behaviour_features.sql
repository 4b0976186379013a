WITH subject AS {{_archive_now}}
SELECT id, structuring_velocity, passthrough_turnover, withdrawal_deviation, arbitrage_flag,
       hours_since_fiat_deposit, rapid_cycling
FROM {{_velocity}}
JOIN {{_deviation}} USING (id)
JOIN {{_price_gap}} USING (id)
JOIN {{_recency}} USING (id)
