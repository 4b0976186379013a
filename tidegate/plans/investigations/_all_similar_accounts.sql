-- Every pair that the approximate search may report.
WITH footprints AS (
    SELECT *, count(*) OVER (PARTITION BY user_code) AS size
    FROM {{_identifiers}}
    WHERE n_users <= 1000
    QUALIFY size >= 8
)
SELECT a.user_code AS user_a, b.user_code AS user_b,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM footprints a
JOIN footprints b USING (kind, identifier)
WHERE a.user_code < b.user_code
GROUP BY user_a, user_b, a.size, b.size
HAVING jaccard >= 0.25
