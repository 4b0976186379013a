SELECT *
FROM {{cdc_decode}}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC, row_pos DESC) = 1
