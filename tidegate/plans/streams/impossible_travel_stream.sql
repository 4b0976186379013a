SELECT id, user_code, previous_id, distance_km, gap_ms
FROM {{_journeys}}
WHERE too_fast
