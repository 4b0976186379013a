"""Health and calibration reports for feature drift, traffic patterns and external services."""
