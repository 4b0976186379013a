"""Scalar expression helpers. Each takes Spark SQL expression strings and returns one."""
