WITH changes AS {{cdc_decode}},
inserts AS (
    SELECT * FROM changes WHERE op = 'INSERT'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset, row_pos) = 1
), compared AS (
    SELECT i.id, i.user_code, i.msg_offset AS insert_offset, u.msg_offset AS update_offset,
           if(i.address IS DISTINCT FROM u.address, ['address'], [])
           || if(i.chain IS DISTINCT FROM u.chain, ['chain'], [])
           || if(i.withdraw_amount IS DISTINCT FROM u.withdraw_amount, ['withdraw_amount'], [])
           || if(i.withdraw_currency IS DISTINCT FROM u.withdraw_currency,
                 ['withdraw_currency'], []) AS changed_fields,
           i.withdraw_amount AS old_amount, u.withdraw_amount AS new_amount,
           i.address AS old_address, u.address AS new_address
    FROM inserts i
    JOIN changes u ON u.id = i.id AND u.op = 'UPDATE' AND u.msg_offset > i.msg_offset
    QUALIFY row_number() OVER (PARTITION BY i.id ORDER BY u.msg_offset DESC, u.row_pos DESC) = 1
)
SELECT * FROM compared WHERE len(changed_fields) > 0
