SELECT msg_offset, row_pos, id, create_at,
       max(create_at) OVER (ORDER BY msg_offset RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - 10000 AS watermark_ms,
       watermark_ms - create_at AS late_ms
FROM {{cdc_decode}}
WHERE op = 'INSERT' AND create_at IS NOT NULL
QUALIFY create_at < watermark_ms
