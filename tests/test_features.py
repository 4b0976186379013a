"""Test feature formulas on hand-computed boundary cases and the backfill for point-in-time correctness."""

from tests.support.rows import assert_rows_equal, index_by, create_df
from tidegate.clock import DAY_MS, epoch_ms
from tidegate.features.definitions import select_features
from tidegate.features.history import historical_features
from tidegate.features.lookups import LOOKUP_CATALOG
from tidegate.functions.numbers import parse_double
from tidegate.ingest.quality import ACTIVITY_TIME_COLUMNS
from tidegate.plans import DEFAULT_AS_OF
from tidegate.schemas import FEATURES, WITHDRAWALS
from tidegate.sources.tables import Tables

# Each case is (feature column, non-null inputs, expected value).
CASES = [
    ("txn_id", dict(id=5), "5"),
    ("txn_id", dict(id=5, code=0), "0"),
    ("ip_density", {}, 1),
    ("withdrawal_ratio", dict(amount=500, total_balance_sum=250), 2.0),
    ("withdrawal_ratio", dict(amount=500, total_balance_sum=0), 1.0),
    ("withdrawal_ratio", {}, 1.0),
    ("withdrawal_ratio", dict(total_balance_sum=250), None),
    ("destination_age_hours", dict(destination_age_hours=23.9), 23),
    ("destination_age_hours", dict(destination_age_hours=-0.9), 0),
    ("passthrough_turnover", dict(amount=0, trade_vol_24h=10), 0.0),
    ("passthrough_turnover", dict(amount=500, trade_vol_24h=50), 0.1),
    ("passthrough_turnover", dict(trade_vol_24h=50), None),
    ("account_maturity", dict(create_at=2 * DAY_MS - 1, signup_at=0), 1),
    ("account_maturity", dict(create_at=0, signup_at=1), 0),
    ("account_maturity", dict(create_at=-(2**63), signup_at=1), None),
    ("is_round_number", dict(amount=-7), True),
    ("is_round_number", dict(amount=100.5), False),
    ("is_round_number", {}, False),
    ("hours_since_fiat_deposit", dict(create_at=0), 99999.0),
    ("hours_since_fiat_deposit", dict(create_at=0, last_deposit_ts=1_800_000), -0.5),
    ("arbitrage_flag", dict(rate=98, avg_price=100), -0.02),
    ("arbitrage_flag", dict(rate=98, avg_price=0), 0.0),
    ("withdrawal_deviation", dict(amount=500, avg_amount=200, stddev_amount=100), 3.0),
    ("withdrawal_deviation", dict(amount=500, avg_amount=200, stddev_amount=0), 0.0),
    ("rapid_cycling", dict(create_at=0, last_deposit_ts=0), True),
    ("rapid_cycling", dict(create_at=300_000, last_deposit_ts=0), True),
    ("rapid_cycling", dict(create_at=300_001, last_deposit_ts=0), False),
    ("rapid_cycling", dict(create_at=0, last_deposit_ts=1), False),
    ("time_since_user_login", dict(create_at=5, last_login_ts=5), 999999),
    ("time_since_user_login", dict(create_at=119_999, last_login_ts=0), 1),
    ("time_since_user_login", dict(last_login_ts=0), None),
    ("sanctions_status", {}, "PENDING"),
    ("sanctions_status", dict(sanctions_status=""), ""),
]


def test_feature_formula_boundary_cases(spark):
    schema = WITHDRAWALS.plus(
        number="int", amount="double", rate="double", update_time="timestamp"
    )
    for lookup in LOOKUP_CATALOG.values():
        schema = schema.plus(**lookup.schema.columns)
    input_df = create_df(
        spark, schema, [dict(case[1], number=n) for n, case in enumerate(CASES)]
    )
    actual = index_by("number", select_features(input_df, ["number", *FEATURES.names]))
    for case_id, (column, inputs, expected) in enumerate(CASES):
        assert actual[case_id][column] == expected, (column, inputs)


def test_parse_double_accepts_only_finite_decimal_numbers(spark):
    cases = {" 1.5 ": 1.5, "+.5": 0.5, "5.": 5.0, "-1E+3": -1000.0}
    cases |= dict.fromkeys(
        ["", ".", "12,50", "NaN", "Infinity", "1e999", "1d", "0x1p3", "1\n"]
    )
    input_df = create_df(spark, "written string", zip(cases))
    assert (
        dict(input_df.selectExpr("written", parse_double("written")).collect()) == cases
    )


def test_backfill_does_not_leak_future_activity(spark, tiny):
    cutoff_ms = epoch_ms(DEFAULT_AS_OF) - 10 * DAY_MS
    tables = Tables(spark, tiny.path)
    filtered_tables = {
        name: getattr(tables, name).where(f"{time_column} <= {cutoff_ms}")
        for name, time_column in ACTIVITY_TIME_COLUMNS.items()
    }
    full_backfill = tiny.stated("feature_backfill")
    expected = [
        row for row in full_backfill if epoch_ms(row["update_time"]) <= cutoff_ms
    ]
    assert_rows_equal(
        historical_features(tables.replacing(**filtered_tables)), expected
    )
