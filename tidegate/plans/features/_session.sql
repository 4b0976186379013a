-- For each row of the enclosing statement's "subject", as of that row's own clock t.
SELECT s.id, s.t, l.id AS login_id, l.ip AS last_ip, l.device_id AS last_device_id,
       coalesce(l.session_risk_score, 0) AS session_risk_score,
       (SELECT count(DISTINCT id) = 1 FROM logins
        WHERE user_code = s.user_code AND device_id = l.device_id AND ts <= s.t) AS is_new_device,
       (SELECT count(DISTINCT id) = 1 FROM logins
        WHERE user_code = s.user_code AND ip = l.ip AND ts <= s.t) AS is_new_ip,
       coalesce((SELECT arg_max(too_fast, (ts, id)) FROM {{_journeys}}
                 WHERE user_code = s.user_code AND ts <= s.t), false) AS is_impossible_travel
FROM (
    SELECT *, (SELECT arg_max(id, (ts, id)) FROM logins
               WHERE user_code = subject.user_code AND ts <= subject.t) AS latest_id
    FROM subject
) s
LEFT JOIN (SELECT DISTINCT * FROM logins) l ON l.id = s.latest_id
