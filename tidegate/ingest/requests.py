"""Parse scoring requests from trigger batches and logged API calls. Supports streaming."""

from pyspark.sql import DataFrame

from tidegate.functions.payloads import (
    as_text,
    decode_base64,
    extract_fields,
    first_truthy_field,
    parse_form_entries,
    get_form_value,
    is_truthy,
    is_string,
    extract_string_fields,
    quote_long_integers,
)
from tidegate.ingest.triggers import (
    ROW_ALIASES,
    ROW_CHAIN,
    parse_events,
    decode_message,
    decode_records,
    parse_withdrawal_row,
)
from tidegate.operators.frames import with_columns, with_expensive_columns, parse_json
from tidegate.schemas import Schema

# Accepted aliases for each API call field, in order of precedence.
API_ALIASES = {
    "user_code": ("user_code",),
    "txn_id": ("txn_id", "txnId", "code", "id"),
}
_API_FIELDS = [alias for aliases in API_ALIASES.values() for alias in aliases]
_CALL_COLUMNS = ("is_api_call", "api_failed", "api_user_code", "api_txn_id")

IS_ACCEPTED = "outcome = 'OK'"
PARSING_FAILED = "Request Parsing Failed"

INTAKE = Schema.of(
    "event_id",
    event_id="bigint",
    channel="string",
    outcome="string",
    user_code="string",
    txn_id="string",
)
REQUESTS = INTAKE.plus(received_at="timestamp")
REJECTS = REQUESTS.plus(payload="string")


def _parse_api_call(events: DataFrame) -> DataFrame:
    """Add ``_CALL_COLUMNS`` and ``first_value`` (non-null only for batches) to parsed events."""
    events = with_expensive_columns(
        events,
        first_value="try_variant_get(_document, '$[0].value')",
        _call=extract_fields("_document", "body", "isBase64Encoded"),
    )
    body_text = as_text("_call.body")
    # _body is null if the body is present but cannot be decoded as text.
    events = with_expensive_columns(
        events,
        _body=f"""CASE
            WHEN NOT {is_string("_call.body")} THEN NULL
            WHEN {is_truthy("_call.isBase64Encoded")} THEN {decode_base64(body_text, repair=True)}
            ELSE {body_text} END""",
    )
    events = parse_json(events, quote_long_integers("_body"), _body_json="variant")
    events = with_columns(events, _json="IF(_call.body IS NULL, _document, _body_json)")
    events = with_expensive_columns(
        events, _fields=extract_string_fields("_json", *_API_FIELDS)
    )
    events = with_expensive_columns(
        events, _form=f"CASE WHEN _json IS NULL THEN {parse_form_entries('_body')} END"
    )
    form_exprs = {
        f"_form_{field}": f"coalesce({', '.join(get_form_value('_form', alias) for alias in aliases)})"
        for field, aliases in API_ALIASES.items()
    }
    api_exprs = {
        f"api_{field}": f"coalesce({first_truthy_field('_json', '_fields', *aliases)}, _form_{field})"
        for field, aliases in API_ALIASES.items()
    }
    return with_expensive_columns(
        with_expensive_columns(events, **form_exprs),
        is_api_call="first_value IS NULL",
        api_failed=f"""(_body IS NULL AND {is_truthy("_call.body")})
            OR (_json IS NOT NULL AND _fields IS NULL)""",
        **api_exprs,
    )


def _classify_events(events: DataFrame, *extra_exprs: str) -> DataFrame:
    """Accept or reject events that were parsed both as an API call and as a batch's first row."""
    classified = with_expensive_columns(
        events,
        channel="IF(is_api_call, 'API', 'BATCH')",
        outcome=f"""CASE
            WHEN is_api_call THEN CASE
                WHEN api_failed THEN '{PARSING_FAILED}'
                WHEN api_user_code IS NULL THEN 'Missing user_code'
                ELSE 'OK' END
            WHEN message_outcome <> 'OK' THEN message_outcome
            WHEN NOT is_object THEN '{PARSING_FAILED}'
            WHEN user_code IS NULL THEN 'SKIPPED_NO_USER_CODE'
            ELSE 'OK' END""",
    )
    return classified.selectExpr(
        "event_id",
        "channel",
        "outcome",
        f"CASE WHEN {IS_ACCEPTED} THEN coalesce(user_code, api_user_code) END AS user_code",
        f"CASE WHEN {IS_ACCEPTED} THEN coalesce(txn_id, api_txn_id) END AS txn_id",
        "received_at",
        f"IF({IS_ACCEPTED}, NULL, payload) AS payload",
        *extra_exprs,
    )


def request_intake(events: DataFrame) -> DataFrame:
    """Parse each event into a single scoring request or a rejection reason.

    For a batch, the request is the first row of its first record. Any other event is parsed as an
    API call with its fields in an object, a JSON body or a form body. Rejected events keep their
    payload.
    """
    parsed = parse_json(events, quote_long_integers("payload"), _document="variant")
    parsed = decode_message(_parse_api_call(parsed), "first_value")
    return _classify_events(
        parse_withdrawal_row(parsed, "get(data, 0)", "user_code", "txn_id")
    )


def parse_requests_and_addresses(events: DataFrame) -> DataFrame:
    """Extract the inputs of the decision handler and the address worker, parsing each payload once.

    Rows flagged ``is_request`` match the output of ``request_intake``. Rows flagged
    ``is_withdrawal`` have the same ``address`` and ``chain`` as in ``extract_trigger_rows``. A row
    may have both flags.
    """
    parsed = _parse_api_call(parse_events(events, _document="variant"))
    # The payload is large, so attach it only to the first row of the first record.
    event_expr = f"struct(received_at, payload, {', '.join(_CALL_COLUMNS)})"
    records = _explode_with_event(
        parsed, "records", event_expr, "record", "event_id", "corrupt_from"
    )
    records = decode_records(records, "event").withColumnRenamed(
        "outcome", "message_outcome"
    )
    rows = _explode_with_event(
        records, "data", "event", "element", "event_id", "message_outcome"
    )
    return _classify_events(
        parse_withdrawal_row(rows, "element", *ROW_ALIASES).selectExpr("*", "event.*"),
        "event IS NOT NULL AS is_request",
        "message_outcome = 'OK' AS is_withdrawal",
        "address",
        f"{ROW_CHAIN} AS chain",
    )


def _explode_with_event(
    df: DataFrame,
    array_col: str,
    event_expr: str,
    item_col: str,
    *passthrough_cols: str,
) -> DataFrame:
    """Outer-explode ``array_col``, populating ``event`` only on the first row of each array."""
    arrays = df.selectExpr(
        *passthrough_cols,
        f"nvl({array_col}, array()) AS {item_col}",
        f"array({event_expr}) AS event",
    )
    exploded = arrays.selectExpr(
        *passthrough_cols,
        f"posexplode(arrays_zip({item_col}, event)) AS ({item_col}_pos, pair)",
    )
    return exploded.selectExpr(*passthrough_cols, f"{item_col}_pos", "pair.*")


def accepted_requests(intake: DataFrame) -> DataFrame:
    """Return the events that are valid scoring requests."""
    return intake.where(IS_ACCEPTED).drop("payload")


def rejected_events(intake: DataFrame) -> DataFrame:
    """Return the skipped and rejected events, with their outcome and payload."""
    return intake.where(f"NOT {IS_ACCEPTED}")


def api_requests(events: DataFrame) -> DataFrame:
    """Return the outcome and request fields of each non-batch event."""
    api_calls = request_intake(events).where("channel = 'API'")
    return api_calls.selectExpr("event_id", "outcome", "user_code", "txn_id")
