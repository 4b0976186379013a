SELECT source_address, count(DISTINCT user_code)::INTEGER AS fan_out_count
FROM deposits
WHERE source_address IS NOT NULL AND user_code IS NOT NULL
  AND ts >= {{as_of_ms}} - 86400000 AND ts < {{as_of_ms}}
GROUP BY source_address
