WITH changes AS (SELECT * FROM {{cdc_decode}} WHERE op <> 'DELETE'),
written AS {{_scored_changes}}
SELECT * FROM written
UNION ALL
SELECT * FROM stored_features ANTI JOIN written USING (user_code, txn_id)
