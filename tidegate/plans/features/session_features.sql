WITH subject AS {{_archive_now}}
SELECT id, is_new_device, is_new_ip, session_risk_score, ip_density, cluster_newness_ratio,
       device_density, is_impossible_travel, time_since_user_login
FROM {{_session}}
JOIN {{_crowding}} USING (id)
JOIN {{_recency}} USING (id)
