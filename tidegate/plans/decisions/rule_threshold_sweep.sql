WITH labelled AS (
    SELECT confirmed_fraud,
           unnest(['withdrawal_ratio', 'withdrawal_deviation', 'session_risk_score',
                   'structuring_velocity']) AS feature,
           unnest([coalesce(withdrawal_ratio, 0), coalesce(withdrawal_deviation, 0),
                   coalesce(session_risk_score, 0), coalesce(structuring_velocity, 0)]) AS threshold
    FROM stored_features f
    JOIN accounts a ON f.user_code = a.user_code::VARCHAR
    WHERE confirmed_fraud IS NOT NULL
)
SELECT DISTINCT feature, threshold,
       count(*) OVER flagged AS n_flagged,
       count(*) FILTER (confirmed_fraud) OVER flagged AS n_fraud,
       n_fraud / n_flagged AS fraud_precision,
       n_fraud / nullif(count(*) FILTER (confirmed_fraud) OVER (PARTITION BY feature), 0)
           AS fraud_recall
FROM labelled
WINDOW flagged AS (PARTITION BY feature ORDER BY threshold DESC)
