"""Parse the recorded replies from the sanctions screening service and the block explorer."""

from datetime import datetime

from pyspark.sql import DataFrame

from tidegate.clock import HOUR_MS, epoch_micros
from tidegate.functions.payloads import (
    as_text,
    extract_fields,
    first_truthy,
    is_truthy,
    is_string,
    object_schema,
)
from tidegate.functions.times import parse_iso_timestamp, lacks_timezone
from tidegate.operators.frames import with_columns, with_expensive_columns, parse_json
from tidegate.operators.keyed import latest_per_key

NO_REPLY_ERROR = "EXC_no_reply"
BAD_BODY_ERROR = "EXC_bad_body"
NO_TIMEZONE_ERROR = "EXC_no_zone"

STATUS = "IF(last_error IS NULL, 'CHECKED', 'ERROR')"

_CALL_ERROR = f"""CASE
    WHEN error IS NOT NULL THEN concat('EXC_', error)
    WHEN http_status IS NULL THEN '{NO_REPLY_ERROR}'
    WHEN http_status NOT BETWEEN 200 AND 299 THEN concat('HTTPError_', http_status)
    WHEN http_status <> 200 THEN concat('HTTP_', http_status) END"""


def _latest_replies(
    replies: DataFrame, service: str, key_cols: list[str], json_field: str
) -> DataFrame:
    """Return the latest reply per key, failed or not, with ``call_error`` and parsed ``answer``."""
    service_replies_df = replies.where(f"service = '{service}'").dropna(subset=key_cols)
    latest_df = latest_per_key(service_replies_df, key_cols, ["reply_id"])
    calls_df = latest_df.selectExpr(*key_cols, "body", f"{_CALL_ERROR} AS call_error")
    return parse_json(calls_df, "body", answer=object_schema(json_field))


def sanctions_screening(replies: DataFrame) -> DataFrame:
    """Return whether each screened address is sanctioned. A failed screening yields false."""
    screening_df = _latest_replies(replies, "SCREENING", ["address"], "identifications")
    identifications = "answer.identifications"
    is_malformed = f"answer IS NULL OR schema_of_variant({identifications}) NOT RLIKE '^(ARRAY|OBJECT|STRING)'"
    validated_df = with_columns(
        screening_df,
        last_error=f"coalesce(call_error, CASE WHEN {is_malformed} THEN '{BAD_BODY_ERROR}' END)",
    )
    return validated_df.selectExpr(
        "address",
        f"last_error IS NULL AND {is_truthy(identifications)} AS is_sanctioned",
        f"{STATUS} AS status",
        "last_error",
    )


def wallet_age(replies: DataFrame, as_of: datetime) -> DataFrame:
    """Return each wallet's first-seen timestamp and age in hours.

    A wallet that is unknown to the explorer, or has no parseable timestamp, gets an age of zero.
    A timestamp without a time zone is an error, because the age would be ambiguous.
    """
    df = _latest_replies(replies, "EXPLORER", ["chain", "address"], "data")
    df = with_expensive_columns(
        df, wallets="try_cast(answer.data AS map<string, variant>)"
    )
    wallet_entry = "try_element_at(wallets, address)"
    df = with_expensive_columns(
        df, wallet=extract_fields(wallet_entry, "address", "address_data")
    )
    details_expr = first_truthy("wallet.address", "wallet.address_data")
    df = with_expensive_columns(
        df, details=extract_fields(details_expr, "first_seen_receiving", "first_seen")
    )
    df = with_expensive_columns(
        df, seen=first_truthy("details.first_seen_receiving", "details.first_seen")
    )
    df = with_expensive_columns(
        df, written=f"CASE WHEN {is_string('seen')} THEN {as_text('seen')} END"
    )
    df = with_expensive_columns(df, moment=parse_iso_timestamp("written"))
    validated_df = with_expensive_columns(
        df,
        last_error=f"""CASE
            WHEN call_error IS NOT NULL THEN call_error
            WHEN answer IS NULL OR (answer.data IS NOT NULL AND wallets IS NULL) THEN '{BAD_BODY_ERROR}'
            WHEN wallet IS NULL AND {is_truthy(wallet_entry)} THEN '{BAD_BODY_ERROR}'
            WHEN details IS NULL AND {details_expr} IS NOT NULL THEN '{BAD_BODY_ERROR}'
            WHEN moment IS NOT NULL AND {lacks_timezone("written")} THEN '{NO_TIMEZONE_ERROR}' END""",
    )
    age_hours = f"({epoch_micros(as_of)} - unix_micros(moment)) / {HOUR_MS * 1000}D"
    return validated_df.selectExpr(
        "chain AS explorer_chain",
        "address",
        f"CASE WHEN last_error IS NULL THEN coalesce({age_hours}, 0D) END AS destination_age_hours",
        "CASE WHEN last_error IS NULL THEN moment END AS first_seen_at",
        f"{STATUS} AS status",
        "last_error",
    )
