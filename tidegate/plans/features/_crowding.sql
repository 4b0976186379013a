-- For each row of the enclosing statement's "subject", as of that row's own clock t.
SELECT s.id, greatest(on_ip.users, 1)::INTEGER AS ip_density,
       greatest(on_device.users, 1)::INTEGER AS device_density,
       on_ip.new_users / greatest(on_ip.users, 1) AS cluster_newness_ratio
FROM {{_session}} s,
LATERAL (
    SELECT count(DISTINCT user_code) AS users,
           count(DISTINCT user_code) FILTER (ts - create_at < 604800000) AS new_users
    FROM logins LEFT JOIN accounts USING (user_code)
    WHERE ip = s.last_ip AND ts >= s.t - 86400000 AND ts < s.t
) on_ip,
LATERAL (
    SELECT count(DISTINCT user_code) AS users
    FROM logins
    WHERE device_id = s.last_device_id AND ts >= s.t - 86400000 AND ts < s.t
) on_device
