"""Tests that the approximate monitoring reports stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support.rows import (
    assert_rows_equal,
    index_by,
    create_df,
    pick,
    collect_rows,
)
from tidegate.clock import HOUR_MS
from tidegate.monitoring.traffic import estimate_hourly_ip_density
from tidegate.plans import monitoring
from tidegate.plans.statements import render_sql


def assert_quantile_rank_close(estimate, sorted_values, quantile, relative_error):
    if not sorted_values:
        assert estimate is None
        return
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = relative_error * len(sorted_values) + 1
    assert min_rank <= max_rank, "the estimate is not one of the values"
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_service_health(spark, data):
    exact = data.query(
        """SELECT service, to_timestamp(epoch_ms(replied_at) // 3600000 * 3600) AS hour_start,
                  count(*) AS n_calls,
                  count(*) - count(*) FILTER (error IS NULL AND http_status = 200) AS n_failed,
                  count(*) FILTER (http_status = 429) AS n_throttled,
                  list(latency_ms ORDER BY latency_ms) FILTER (latency_ms IS NOT NULL) AS latencies
           FROM service_replies GROUP BY ALL"""
    )
    latencies = {
        (row["service"], row["hour_start"]): row.pop("latencies") for row in exact
    }
    report = collect_rows(monitoring.service_health(spark, data.path))
    assert_rows_equal([pick(row, *exact[0]) for row in report], exact)
    for row in report:
        sorted_latencies = latencies[row["service"], row["hour_start"]]
        assert_quantile_rank_close(row["p50_ms"], sorted_latencies, 0.5, 0.01)
        assert_quantile_rank_close(row["p95_ms"], sorted_latencies, 0.95, 0.01)


def test_amount_quantiles(spark, data):
    exact = data.query(
        f"""SELECT withdraw_currency, list(amount ORDER BY amount) AS amounts
            FROM ({render_sql("_withdrawal_amounts")})
            WHERE amount > 0 AND withdraw_currency IS NOT NULL GROUP BY ALL"""
    )
    report = index_by(
        "withdraw_currency", monitoring.approx_amount_quantiles(spark, data.path)
    )
    assert len(report) == len(exact)
    for group in exact:
        row = report[group["withdraw_currency"]]
        assert row["n_withdrawals"] == len(group["amounts"])
        for percentile in (50, 90, 99):
            assert_quantile_rank_close(
                row[f"p{percentile}"], group["amounts"], percentile / 100, 0.001
            )


def test_ip_density(spark, data):
    exact = data.query("""WITH visits AS (
               SELECT DISTINCT ip, user_code, ts // 3600000 + 1 AS hour FROM logins
               WHERE ip IS NOT NULL AND user_code IS NOT NULL AND ts IS NOT NULL)
           SELECT h.ip, to_timestamp(h.hour * 3600) AS hour_end, count(DISTINCT user_code) AS users
           FROM (SELECT DISTINCT ip, hour FROM visits) h
           JOIN visits v ON v.ip = h.ip AND v.hour BETWEEN h.hour - 23 AND h.hour
           GROUP BY ALL""")
    report = collect_rows(monitoring.approx_ip_density(spark, data.path))
    estimates = {(row["ip"], row["hour_end"]): row["approx_users"] for row in report}
    assert len(report) == len(exact)
    for row in exact:
        estimate = estimates[row["ip"], row["hour_end"]]
        assert estimate >= 1
        assert abs(estimate - row["users"]) <= max(2, 0.1 * row["users"])


def test_high_cardinality_ip_estimate_is_accurate_and_expires_after_24_hours(spark):
    bulk_logins = spark.range(200_000).selectExpr(
        "'' AS ip", "id AS user_code", "-1 AS ts"
    )
    later_logins = [
        ("", -1, 23 * HOUR_MS - 1),
        ("", -1, 23 * HOUR_MS),
        ("", None, 0),
        (None, 1, 0),
    ]
    logins = bulk_logins.union(
        create_df(spark, "ip string, user_code bigint, ts bigint", later_logins)
    )
    estimates = [
        row.approx_users for row in sorted(estimate_hourly_ip_density(logins).collect())
    ]
    assert estimates == pytest.approx([200_000, 200_001, 1], rel=0.1)


def test_heavy_destinations(spark, data):
    exact = data.query("""SELECT address, count(DISTINCT id) AS approx_count,
                  (sum(approx_count) OVER ())::BIGINT AS n_total
           FROM withdrawals WHERE address <> '' GROUP BY address
           QUALIFY approx_count * 1000 > n_total""")
    assert_rows_equal(monitoring.approx_heavy_destinations(spark, data.path), exact)
