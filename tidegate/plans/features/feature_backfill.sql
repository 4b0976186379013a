WITH subject AS (SELECT * FROM {{_archive_then}} WHERE t IS NOT NULL)
SELECT * FROM {{_risk_columns}}
