"""Parse trigger batches: JSON arrays of ``{"value": change message}`` records.

Message encodings and field names vary by producer. Every record is assigned an outcome, and a
malformed payload never fails a job. All functions except ``summarise_batch_outcomes`` support
streaming.
"""

from pyspark.sql import DataFrame

from tidegate.functions.payloads import (
    as_text,
    decode_base64,
    first_truthy_field,
    is_truthy,
    extract_string_fields,
    quote_long_integers,
)
from tidegate.operators.frames import (
    to_select_exprs,
    with_columns,
    with_expensive_columns,
    parse_json,
    aggregate_by,
)

# Accepted aliases for each withdrawal row field, in order of precedence.
ROW_ALIASES = {
    "user_code": ("user_code", "userCode"),
    "txn_id": ("code", "transaction_id", "id"),
    "address": ("address", "withdraw_address"),
    "chain": ("chain", "network", "withdraw_chain", "withdraw_currency"),
}
UNKNOWN_CHAIN = "UNKNOWN"
ROW_CHAIN = f"CASE WHEN is_object THEN upper(coalesce(chain, '{UNKNOWN_CHAIN}')) END"

_BATCH_SCHEMA = "array<struct<value: variant>>"
_MESSAGE_SCHEMA = "struct<type: variant, data: array<variant>>"


def decode_message(records: DataFrame, value_col: str) -> DataFrame:
    """Decode the message in ``value_col``: a JSON object, JSON text, or base64-encoded JSON text.

    Adds ``encoding``, ``message_outcome`` and ``data``, the message's array of rows.
    """
    decoded = with_expensive_columns(
        records, _object=f"try_cast({value_col} AS {_MESSAGE_SCHEMA})"
    )
    decoded = with_expensive_columns(
        decoded, _text=f"CASE WHEN _object IS NULL THEN {as_text(value_col)} END"
    )
    decoded = with_expensive_columns(decoded, _unpacked=decode_base64("_text"))
    json_text = quote_long_integers("coalesce(_unpacked, _text)")
    decoded = parse_json(decoded, json_text, _parsed=_MESSAGE_SCHEMA)
    decoded = with_columns(decoded, _message="coalesce(_object, _parsed)")
    is_empty = rf"coalesce(_unpacked, {as_text(value_col)}) RLIKE r'^\s*\{{\s*\}}'"
    is_invalid = f"_message IS NULL OR (_message.data IS NULL AND {is_empty})"
    classified = with_expensive_columns(
        decoded,
        encoding=f"""CASE
            WHEN {is_invalid} THEN NULL
            WHEN _text IS NULL THEN 'OBJECT'
            WHEN _unpacked IS NULL THEN 'JSON'
            ELSE 'BASE64' END""",
        message_outcome=f"""CASE
            WHEN {is_invalid} THEN 'SKIPPED_INVALID_VALUE'
            WHEN {as_text("_message.type")} <> 'INSERT' AND {is_truthy("_message.type")}
                THEN 'SKIPPED_NON_INSERT'
            WHEN _message.data IS NULL OR size(_message.data) = 0 THEN 'SKIPPED_EMPTY_DATA'
            ELSE 'OK' END""",
    )
    return classified.selectExpr(
        *records.columns, "encoding", "message_outcome", "_message.data AS data"
    )


def parse_withdrawal_row(df: DataFrame, row_expr: str, *fields: str) -> DataFrame:
    """Extract ``fields`` from a JSON withdrawal row as string columns, and add ``is_object``."""
    aliases = [alias for field in fields for alias in ROW_ALIASES[field]]
    df = with_expensive_columns(df, _row=extract_string_fields(row_expr, *aliases))
    # One projection per field keeps each generated method small enough for the JVM to compile.
    for field in fields:
        field_expr = first_truthy_field(row_expr, "_row", *ROW_ALIASES[field])
        df = with_expensive_columns(df, **{field: field_expr})
    return with_columns(df, is_object="_row IS NOT NULL").drop("_row")


def parse_events(events: DataFrame, **extra_schemas: str) -> DataFrame:
    """Parse each payload into ``is_json``, ``records``, ``corrupt_from`` and ``extra_schemas``."""
    payload = quote_long_integers("payload")
    parsed = parse_json(
        events, payload, flag="is_json", records=_BATCH_SCHEMA, **extra_schemas
    )
    # A batch is treated as corrupt from its first non-object record onwards.
    return with_expensive_columns(
        parsed,
        corrupt_from="""nullif(
            array_position(transform(records, record -> record IS NULL), true), 0) - 1""",
    )


def decode_records(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Decode each exploded ``record`` into its ``encoding``, ``outcome`` and valid ``data``."""
    is_abandoned = "record_pos >= corrupt_from"
    outcome_expr = f"IF({is_abandoned}, 'ABANDONED', message_outcome)"
    column_exprs = {
        "encoding": f"IF({is_abandoned}, NULL, encoding)",
        "outcome": outcome_expr,
        "data": f"CASE WHEN {outcome_expr} = 'OK' THEN data END",
    }
    return decode_message(records, "record.value").selectExpr(
        "event_id", *passthrough_cols, "record_pos", *to_select_exprs(column_exprs)
    )


def _explode_records(events: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per record, or one with a null ``record_pos`` for an event with no records."""
    records = (
        parse_events(events)
        .selectExpr(
            "event_id",
            *passthrough_cols,
            "corrupt_from",
            """CASE
            WHEN NOT is_json THEN 'INVALID_EVENT'
            WHEN records IS NULL THEN 'SKIP_NOT_LIST'
            WHEN corrupt_from IS NOT NULL THEN 'ERROR'
            ELSE 'PROCESSED' END AS event_outcome""",
            "records",
        )
        .selectExpr(
            "* EXCEPT (records)", "posexplode_outer(records) AS (record_pos, record)"
        )
    )
    return decode_records(records, *passthrough_cols, "event_outcome")


def parse_trigger_records(events: DataFrame) -> DataFrame:
    """Return the encoding, outcome and row count of each record in each batch."""
    records = _explode_records(events).where("record_pos IS NOT NULL")
    return records.selectExpr(
        "event_id",
        "record_pos",
        "encoding",
        "outcome",
        "coalesce(array_size(data), 0) AS n_rows",
    )


def extract_trigger_rows(events: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract the request key and address key from every row of the withdrawal insert records.

    ``passthrough_cols`` lists additional event columns to include in the output.
    """
    rows = _explode_records(events, *passthrough_cols).selectExpr(
        "event_id",
        *passthrough_cols,
        "record_pos",
        "posexplode(data) AS (row_pos, element)",
    )
    return parse_withdrawal_row(rows, "element", *ROW_ALIASES).selectExpr(
        "event_id",
        "record_pos",
        "row_pos",
        "is_object",
        "user_code",
        "txn_id",
        "address",
        f"{ROW_CHAIN} AS chain",
        *passthrough_cols,
    )


def summarise_batch_outcomes(events: DataFrame) -> DataFrame:
    """Return each event's batch outcome and its counts of valid, missing-address and error rows."""
    rows = _explode_records(events).selectExpr(
        "event_id",
        "event_outcome AS outcome",
        "posexplode_outer(data) AS (row_pos, element)",
    )
    return aggregate_by(
        parse_withdrawal_row(rows, "element", "address"),
        ["event_id", "outcome"],
        rows_processed="count(row_pos)",
        rows_ok="count(address)",
        rows_no_address="count_if(is_object AND address IS NULL)",
        rows_error="count_if(row_pos IS NOT NULL AND NOT is_object)",
    )
