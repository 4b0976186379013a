"""Distances between logins. A position is a struct with ``lat``, ``lon`` and ``ts``."""

from tidegate.clock import HOUR_MS

EARTH_RADIUS_KM = 6371
MAX_SPEED_KMH = 900

HAS_VALID_COORDINATES = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
POSITION = "struct(ts, id, lat, lon)"


def distance_km(start: str, end: str) -> str:
    """Compute the great-circle (haversine) distance; exactly 0 for equal coordinates."""
    haversine = f"""
        pow(sin(radians({end}.lat - {start}.lat) / 2), 2)
        + cos(radians({start}.lat)) * cos(radians({end}.lat))
        * pow(sin(radians({end}.lon - {start}.lon) / 2), 2)"""
    # For antipodal points, rounding can push the sine slightly above 1, where asin returns NaN.
    return f"{2 * EARTH_RADIUS_KM} * nanvl(asin(sqrt({haversine})), pi() / 2)"


def too_fast(start: str, end: str) -> str:
    """Check whether the implied travel speed exceeds ``MAX_SPEED_KMH`` (airliner speed).

    Always true for different locations with the same timestamp.
    """
    elapsed_hours = f"try_subtract({end}.ts, {start}.ts) / {HOUR_MS}D"
    return f"{distance_km(start, end)} > {MAX_SPEED_KMH} * ({elapsed_hours})"
