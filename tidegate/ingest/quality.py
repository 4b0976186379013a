"""Data quality metrics for defects in the activity tables that would distort risk features."""

from datetime import datetime

from pyspark.sql import DataFrame

from tidegate.clock import epoch_ms
from tidegate.operators.frames import union_by_name, aggregate_by
from tidegate.operators.keyed import lookup_join
from tidegate.sources.tables import Tables

# Maps each activity table to its event-time column.
ACTIVITY_TIME_COLUMNS = {
    "withdrawals": "create_at",
    "logins": "ts",
    "deposits": "ts",
    "trades": "ts",
}


def input_quality_report(tables: Tables, as_of: datetime) -> DataFrame:
    """Return one row of data quality counts per activity table.

    All counts except ``n_rows`` and ``n_repeats`` are computed after deduplication.
    """
    activity = union_by_name(
        *(
            getattr(tables, name).selectExpr(
                f"'{name}' AS table_name", "id", "user_code", f"{time_col} AS ts"
            )
            for name, time_col in ACTIVITY_TIME_COLUMNS.items()
        )
    )
    deduplicated = aggregate_by(activity, activity.columns, copies="count(*)")
    accounts = tables.accounts.selectExpr(
        "user_code", "create_at AS signup_at", "true AS known"
    )
    # Add a placeholder row with a null id per table so that empty tables appear in the report.
    table_name_values = ", ".join(f"('{name}')" for name in ACTIVITY_TIME_COLUMNS)
    placeholders = tables.spark.sql(
        f"SELECT * FROM VALUES {table_name_values} AS headings(table_name)"
    )
    return aggregate_by(
        union_by_name(lookup_join(deduplicated, accounts, ["user_code"]), placeholders),
        ["table_name"],
        n_rows="coalesce(sum(copies), 0)",
        n_repeats="coalesce(sum(copies - 1), 0)",
        n_no_user="count(id) - count(user_code)",
        n_no_time="count(id) - count(ts)",
        n_future=f"count_if(ts > {epoch_ms(as_of)})",
        n_unknown_user="count(user_code) - count(known)",
        n_before_signup="count_if(ts < signup_at)",
    )
