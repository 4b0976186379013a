"""FIFO matching of deposits to the withdrawals they funded.

A per-user queue would force a high-volume account into a single task. Instead, running aggregates
map each deposit and withdrawal to an interval of the user's cumulative deposited cents. A deposit
funds a withdrawal wherever their intervals overlap.
"""

from pyspark.sql import DataFrame

from tidegate.clock import HOUR_MS
from tidegate.features.definitions import AMOUNT, RATE
from tidegate.operators.aggregates import Max, Min, Sum
from tidegate.operators.frames import (
    with_expensive_columns,
    union_by_name,
    aggregate_by,
)
from tidegate.operators.ordered import OrderedRows
from tidegate.sinks.folders import materialize

PASS_THROUGH_WINDOW_MS = HOUR_MS
PASS_THROUGH_SHARE = 0.5

# Values are capped at this many cents so that sums fit in 38 digits. The cap is effectively
# unbounded: exhausting it would take a billion matches of the maximum bigint size.
_UNBOUNDED_CENTS = "1e28D"


def _build_ledger(withdrawals: DataFrame, deposits: DataFrame) -> DataFrame:
    """Union deposits and withdrawals with a user, a timestamp and a positive value in cents."""
    entries = union_by_name(
        deposits.selectExpr(
            "user_code", "ts", "false AS is_out", "id", "amount AS dollars"
        ),
        withdrawals.selectExpr(
            "user_code",
            "create_at AS ts",
            "true AS is_out",
            "id",
            f"{AMOUNT} * {RATE} AS dollars",
        ),
    ).dropna(subset=["user_code", "ts"])
    positive_entries = with_expensive_columns(
        entries, value="dollars * 100 + 0.5D"
    ).where("nanvl(value, 0D) >= 1")
    capped_cents = f"CAST(least(value, {_UNBOUNDED_CENTS}) AS decimal(38, 0))"
    cents = f"coalesce(try_cast(value AS bigint), {capped_cents})"
    return positive_entries.selectExpr("* EXCEPT (dollars, value)", f"{cents} AS cents")


def _compute_cumulative_intervals(ledger: DataFrame) -> DataFrame:
    """Map each entry to the ``[low, high)`` interval of deposited cents it adds or consumes."""
    running_sums = {
        "paid_in": Sum("IF(is_out, 0, cents)"),
        "asked": Sum("IF(is_out, cents, 0)"),
    }
    # The largest overdraft so far is the total unfunded amount, which later deposits never cover.
    min_balance = Min("paid_in - asked")
    running_totals = (
        OrderedRows.of(ledger, ["user_code"], ["ts", "is_out", "id"])
        .distinct()
        .scan(through=running_sums)
        .scan(through={"deepest": min_balance}, before={"deepest_before": min_balance})
    )
    return running_totals.rows.selectExpr(
        "user_code",
        "ts",
        "is_out",
        "id",
        "IF(is_out, asked + least(deepest_before, 0), paid_in) - cents AS low",
        "IF(is_out, asked + least(deepest, 0), paid_in) AS high",
    ).where("low < high")


def match_deposits(withdrawals: DataFrame, deposits: DataFrame) -> DataFrame:
    """Return one row per matched deposit and withdrawal, with the amount and holding time.

    Transfers of any size are matched. ``cents`` is null only if a single match overflows a bigint.
    """
    intervals = materialize(
        _compute_cumulative_intervals(_build_ledger(withdrawals, deposits))
    )
    interval_expr = "struct(low, high, id, ts)"
    # Every overlap starts where one of its two intervals starts, so each row yields at most one.
    latest_intervals = OrderedRows.of(intervals, ["user_code"], ["low", "is_out"]).scan(
        through={
            "source": Max(f"CASE WHEN NOT is_out THEN {interval_expr} END"),
            "use": Max(f"CASE WHEN is_out THEN {interval_expr} END"),
        }
    )
    return latest_intervals.rows.where("use.high > low").selectExpr(
        "use.id AS withdrawal_id",
        "source.id AS deposit_id",
        "user_code",
        "try_cast(least(source.high, use.high) - low AS bigint) AS cents",
        "try_subtract(use.ts, source.ts) AS held_ms",
    )


def find_pass_through_accounts(matches: DataFrame) -> DataFrame:
    """Find users who withdrew most of their matched funds within an hour of depositing them."""
    user_stats = aggregate_by(
        matches,
        ["user_code"],
        matched_cents="try_sum(cents)",
        quick_share=f"sum(IF(held_ms <= {PASS_THROUGH_WINDOW_MS}, cents, 0D)) / sum(double(cents))",
        mean_held_hours=f"sum(double(cents) * held_ms) / sum(double(cents)) / {HOUR_MS}",
    )
    return user_stats.where(f"quick_share > {PASS_THROUGH_SHARE}")
