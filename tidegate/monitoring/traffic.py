"""Traffic metrics built on mergeable aggregates whose size stays bounded for hot keys."""

from pyspark.sql import DataFrame

from tidegate.clock import DAY_MS, HOUR_MS
from tidegate.features.definitions import AMOUNT
from tidegate.functions.times import period_start, millis_to_timestamp
from tidegate.operators.frames import with_expensive_columns, aggregate_by
from tidegate.sinks.folders import ScratchDir

# 2^12 HyperLogLog registers give a standard error of 1.6%, and small counts are nearly exact.
HLL_PRECISION = 12

HEAVY_HITTER_SHARE = 0.001


def compute_service_health(responses: DataFrame) -> DataFrame:
    """Compute calls, failures and latency quantiles (0.1% rank error) per service and UTC hour."""
    hour_expr = millis_to_timestamp(period_start("unix_millis(replied_at)", HOUR_MS))
    latency_quantiles = "percentile_approx(latency_ms, array(0.5, 0.95), 1000)"
    return aggregate_by(
        responses,
        ["service", f"{hour_expr} AS hour_start"],
        n_calls="count(*)",
        n_failed="count_if(error IS NOT NULL OR NOT http_status <=> 200)",
        n_throttled="count_if(http_status = 429)",
        p50_ms=f"{latency_quantiles}[0]",
        p95_ms=f"{latency_quantiles}[1]",
    )


def estimate_hourly_ip_density(logins: DataFrame) -> DataFrame:
    """Estimate distinct users per IP over the 24 hours ending with each of its active hours."""
    hourly_sketches = aggregate_by(
        logins.dropna(subset=["ip", "user_code", "ts"]),
        ["ip", f"try_add({period_start('ts', HOUR_MS)}, {HOUR_MS}) AS end_ms"],
        users=f"hll_sketch_agg(user_code, {HLL_PRECISION})",
    )
    # Even a carrier IP is pre-aggregated to one sketch per hour, so window partitions stay small.
    day_window = f"PARTITION BY ip ORDER BY end_ms RANGE {DAY_MS - HOUR_MS} PRECEDING"
    return hourly_sketches.selectExpr(
        "ip",
        f"{millis_to_timestamp('end_ms')} AS hour_end",
        f"hll_sketch_estimate(hll_union_agg(users) OVER ({day_window})) AS approx_users",
    )


def estimate_amount_quantiles(withdrawals: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 withdrawal amount per currency (0.01% rank error)."""
    with_currency = withdrawals.where("withdraw_currency IS NOT NULL")
    amounts = with_expensive_columns(with_currency, amount=AMOUNT).where("amount > 0")
    quantiles = "percentile_approx(amount, array(0.5, 0.9, 0.99), 10000)"
    return aggregate_by(
        amounts.selectExpr("id", "withdraw_currency", "amount").distinct(),
        ["withdraw_currency"],
        n_withdrawals="count(*)",
        p50=f"{quantiles}[0]",
        p90=f"{quantiles}[1]",
        p99=f"{quantiles}[2]",
    )


def find_heavy_hitter_destinations(
    withdrawals: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the addresses that receive more than ``share`` of all withdrawals.

    Deduplication already requires shuffling the ids. Exact counts add little to that cost, so no
    sketch is used.
    """
    counts = aggregate_by(
        withdrawals.where("address <> ''"), ["address"], n="count(DISTINCT id)"
    )
    counts, metrics = ScratchDir(counts.sparkSession).keep_measured(
        counts, total="sum(n)"
    )
    total = metrics["total"] or 0
    return counts.where(f"n > {int(share * total)}").selectExpr(
        "address", "n AS approx_count", f"{total}L AS n_total"
    )
