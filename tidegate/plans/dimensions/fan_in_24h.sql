SELECT address AS destination_address, count(DISTINCT user_code)::INTEGER AS fan_in_count
FROM withdrawals
WHERE address IS NOT NULL AND user_code IS NOT NULL
  AND create_at >= {{as_of_ms}} - 86400000 AND create_at < {{as_of_ms}}
GROUP BY address
