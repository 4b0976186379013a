WITH observed AS (
    SELECT epoch_us(update_time) >= ({{as_of_ms}} - 604800000) * 1000 AS is_recent,
           unnest(['withdrawal_ratio', 'withdrawal_deviation', 'session_risk_score',
                   'account_maturity', 'ip_density', 'destination_age_hours']) AS feature,
           unnest([withdrawal_ratio, withdrawal_deviation, session_risk_score,
                   account_maturity, ip_density, destination_age_hours]) AS x
    FROM stored_features
), sorted AS (
    SELECT feature, coalesce(list(x ORDER BY x) FILTER (NOT is_recent AND x IS NOT NULL), []) AS xs
    FROM observed
    GROUP BY feature
), deciles AS (
    SELECT feature, list_distinct([xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)]) AS edges
    FROM sorted
), bins AS (
    SELECT feature, count(*) FILTER (NOT is_recent) AS earlier, count(*) FILTER (is_recent) AS later
    FROM observed
    JOIN deciles USING (feature)
    GROUP BY feature, x IS NULL, len([edge FOR edge IN edges IF edge < x])
), shares AS (
    SELECT *, greatest(earlier / sum(earlier) OVER (PARTITION BY feature), 0.0001) AS b,
           greatest(later / sum(later) OVER (PARTITION BY feature), 0.0001) AS r
    FROM bins
)
SELECT feature, sum(earlier)::BIGINT AS n_baseline, sum(later)::BIGINT AS n_recent,
       CASE WHEN n_baseline > 0 AND n_recent > 0 THEN sum((r - b) * ln(r / b)) END AS psi
FROM shares
GROUP BY feature
