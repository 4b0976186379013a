WITH private AS (SELECT * FROM {{_identifiers}} WHERE n_users <= 20)
SELECT a.user_code AS user_a, b.user_code AS user_b,
       count(*) FILTER (kind = 'device') AS n_devices,
       count(*) FILTER (kind = 'ip') AS n_ips,
       count(*) FILTER (kind = 'address') AS n_addresses
FROM private a
JOIN private b USING (kind, identifier)
WHERE a.user_code < b.user_code
GROUP BY user_a, user_b
