-- Every located login, with the way from the user's located login before it.
WITH steps AS (
    SELECT id, user_code, ts, lat, lon,
           lag(id) OVER w AS previous_id, ts - lag(ts) OVER w AS gap_ms,
           lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
    FROM (SELECT DISTINCT * FROM logins)
    WHERE user_code IS NOT NULL AND ts IS NOT NULL
      AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    WINDOW w AS (PARTITION BY user_code ORDER BY ts, id)
)
SELECT id, user_code, ts, previous_id, gap_ms,
       sin(radians(lat - lat0) / 2) ^ 2
           + cos(radians(lat0)) * cos(radians(lat)) * sin(radians(lon - lon0) / 2) ^ 2 AS haversine,
       2 * 6371 * atan2(sqrt(haversine), sqrt(abs(1 - haversine))) AS distance_km,
       coalesce(distance_km > 900 * gap_ms / 3600000, false) AS too_fast
FROM steps
