SELECT * FROM stored_features
QUALIFY row_number() OVER (PARTITION BY user_code ORDER BY update_time DESC, txn_id DESC) = 1
