"""Parse the withdrawal table's CDC log of ``{"type": ..., "data": [row, ...]}`` messages."""

from pyspark.sql import DataFrame

from tidegate.clock import SECOND_MS
from tidegate.functions.literals import string_list_literal
from tidegate.functions.payloads import as_integer
from tidegate.operators.aggregates import Max
from tidegate.operators.frames import (
    to_select_exprs,
    with_columns,
    parse_json,
    aggregate_by,
)
from tidegate.operators.keyed import latest_per_key
from tidegate.operators.ordered import OrderedRows
from tidegate.schemas import WITHDRAWALS, Schema
from tidegate.sinks.folders import materialize

OPERATIONS = ("INSERT", "UPDATE", "DELETE")
IS_DELETE = "op = 'DELETE'"

# Changes are applied in the order of these columns, never by timestamp.
SEQUENCE_COLUMNS = {"msg_offset": "bigint", "row_pos": "int"}

CHANGES = Schema.of(
    *SEQUENCE_COLUMNS,
    **SEQUENCE_COLUMNS,
    op="string",
    received_at="timestamp",
    **WITHDRAWALS.columns,
)

WATERMARK_DELAY_MS = 10 * SECOND_MS

# Fields that determine a withdrawal's destination or amount.
MONEY_FIELDS = ("address", "chain", "withdraw_amount", "withdraw_currency")


def decode_changes(messages: DataFrame) -> DataFrame:
    """Parse CDC messages into one typed row per withdrawal change. Supports streaming.

    Malformed fields become null, and malformed messages are dropped.
    """
    bigint_cols = [
        name for name, dtype in WITHDRAWALS.columns.items() if dtype == "bigint"
    ]
    row_ddl = WITHDRAWALS.plus(**dict.fromkeys(bigint_cols, "variant")).ddl
    message_schema = f"struct<type string, data array<struct<{row_ddl}>>>"
    parsed = parse_json(messages, "payload", message=message_schema)
    rows = parsed.where(
        f"message.type IN {string_list_literal(OPERATIONS)}"
    ).selectExpr(
        "msg_offset",
        "received_at",
        "message.type AS op",
        "posexplode(message.data) AS (row_pos, row)",
    )
    column_exprs = {name: f"row.{name}" for name in WITHDRAWALS.names}
    column_exprs |= {name: as_integer(column_exprs[name]) for name in bigint_cols}
    return rows.where("row IS NOT NULL").selectExpr(
        *SEQUENCE_COLUMNS, "op", "received_at", *to_select_exprs(column_exprs)
    )


def unreadable_messages(messages: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the messages that produced no rows in ``changes``."""
    return messages.join(changes, "msg_offset", "left_anti")


def latest_change_per_id(changes: DataFrame) -> DataFrame:
    """Return the latest change for each withdrawal, which determines its current state."""
    return latest_per_key(
        changes.where("id IS NOT NULL"), ["id"], list(SEQUENCE_COLUMNS)
    )


def edited_withdrawals(changes: DataFrame) -> DataFrame:
    """Return withdrawals whose latest update differs from the scored insert in ``MONEY_FIELDS``."""
    version_expr = f"struct(msg_offset, row_pos, user_code, {', '.join(MONEY_FIELDS)})"
    versions = aggregate_by(
        changes.where("id IS NOT NULL"),
        ["id"],
        inserted=f"min({version_expr}) FILTER (WHERE op = 'INSERT')",
        updated=f"max({version_expr}) FILTER (WHERE op = 'UPDATE')",
    )
    changed_field_exprs = ", ".join(
        f"IF(inserted.{name} <=> updated.{name}, NULL, '{name}')"
        for name in MONEY_FIELDS
    )
    diffs = versions.where("updated > inserted").selectExpr(
        "id",
        "inserted.user_code AS user_code",
        "inserted.msg_offset AS insert_offset",
        "updated.msg_offset AS update_offset",
        f"array_compact(array({changed_field_exprs})) AS changed_fields",
        "inserted.withdraw_amount AS old_amount",
        "updated.withdraw_amount AS new_amount",
        "inserted.address AS old_address",
        "updated.address AS new_address",
    )
    return diffs.where("size(changed_fields) > 0")


def late_withdrawals(
    changes: DataFrame, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Return the inserts that an event-time watermark with the given delay would have dropped."""
    inserts = changes.where("op = 'INSERT' AND create_at IS NOT NULL")
    inserts = materialize(inserts.selectExpr(*SEQUENCE_COLUMNS, "id", "create_at"))
    # Sort by event time within each message, so that rows from the same message can neither make
    # a row late nor advance the watermark of a late row.
    ordered = OrderedRows.of(inserts, [], ["msg_offset", "create_at", "row_pos"])
    with_running_max = ordered.scan(before={"newest": Max("create_at")}).rows
    with_watermark = with_columns(
        with_running_max, watermark_ms=f"try_subtract(newest, {delay_ms})"
    )
    return with_watermark.where("create_at < watermark_ms").selectExpr(
        *inserts.columns,
        "watermark_ms",
        "try_subtract(watermark_ms, create_at) AS late_ms",
    )
