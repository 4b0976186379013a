"""Row-by-row reference implementation of trigger event parsing, using only the standard library."""

import base64
import json
from itertools import takewhile
from urllib.parse import parse_qsl

NOT_JSON = object()


def load(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return NOT_JSON


def decode_base64(text):
    try:
        return base64.b64decode(text, validate=True).decode()
    except ValueError:
        return None


def first_non_empty(fields, names):
    return next((str(fields[name]) for name in names.split() if fields.get(name)), None)


def decode_record_value(value):
    """Decode a record value into an ``(encoding, outcome, data_rows)`` tuple."""
    candidates = [("OBJECT", value)]
    if isinstance(value, str):
        candidates = [("BASE64", load(decode_base64(value))), ("JSON", load(value))]
    encoding, message = next(
        (pair for pair in candidates if pair[1] is not NOT_JSON), (None, None)
    )
    match message:
        case {"type": operation} if operation and operation != "INSERT":
            return encoding, "SKIPPED_NON_INSERT", []
        case {"data": [_, *_] as data_rows}:
            return encoding, "OK", data_rows
        case dict() if message:
            return encoding, "SKIPPED_EMPTY_DATA", []
    return None, "SKIPPED_INVALID_VALUE", []


def classify_records(payload):
    batch = load(payload)
    if not isinstance(batch, list):
        return []
    leading_objects = takewhile(lambda item: isinstance(item, dict), batch)
    decoded_records = [
        decode_record_value(item.get("value")) for item in leading_objects
    ]
    return decoded_records + [(None, "ABANDONED", [])] * (
        len(batch) - len(decoded_records)
    )


def extract_row_keys(element):
    if not isinstance(element, dict):
        return dict(
            is_object=False, user_code=None, txn_id=None, address=None, chain=None
        )
    chain = first_non_empty(element, "chain network withdraw_chain withdraw_currency")
    return dict(
        is_object=True,
        user_code=first_non_empty(element, "user_code userCode"),
        txn_id=first_non_empty(element, "code transaction_id id"),
        address=first_non_empty(element, "address withdraw_address"),
        chain=(chain or "unknown").upper(),
    )


def records(events):
    return [
        dict(
            event_id=event["event_id"],
            record_pos=position,
            encoding=encoding,
            outcome=outcome,
            n_rows=len(data),
        )
        for event in events
        for position, (encoding, outcome, data) in enumerate(
            classify_records(event["payload"])
        )
    ]


def rows(events):
    return [
        dict(
            event_id=event["event_id"],
            record_pos=record_pos,
            row_pos=row_pos,
            **extract_row_keys(row),
        )
        for event in events
        for record_pos, (_, _, data) in enumerate(classify_records(event["payload"]))
        for row_pos, row in enumerate(data)
    ]


def batch_outcome(event):
    batch = load(event["payload"])
    event_rows = rows([event])
    if isinstance(batch, list):
        outcome = (
            "PROCESSED" if all(isinstance(item, dict) for item in batch) else "ERROR"
        )
    else:
        outcome = "INVALID_EVENT" if batch is NOT_JSON else "SKIP_NOT_LIST"
    return dict(
        event_id=event["event_id"],
        outcome=outcome,
        rows_processed=len(event_rows),
        rows_ok=sum(row["address"] is not None for row in event_rows),
        rows_no_address=sum(
            row["is_object"] and row["address"] is None for row in event_rows
        ),
        rows_error=sum(not row["is_object"] for row in event_rows),
    )


def parse_api_fields(request):
    """Return the fields of an API request; a non-dict result means that parsing failed."""
    match request:
        case {"body": str(body)} if body:
            text = decode_base64(body) if request.get("isBase64Encoded") else body
            if text is None:
                return None
            return (
                dict(reversed(parse_qsl(text)))
                if load(text) is NOT_JSON
                else load(text)
            )
        case {"body": body}:
            return None if body else {}
    return {} if request is NOT_JSON else request


def intake(event):
    user_code = txn_id = None
    match load(event["payload"]):
        case [{"value": value}, *_]:
            channel, (_, outcome, data) = "BATCH", decode_record_value(value)
            if data:
                keys = extract_row_keys(data[0])
                user_code = keys["user_code"]
                txn_id = keys["txn_id"]
                outcome = (
                    "SKIPPED_NO_USER_CODE"
                    if keys["is_object"]
                    else "Request Parsing Failed"
                )
        case request:
            channel = "API"
            outcome = "Request Parsing Failed"
            fields = parse_api_fields(request)
            if isinstance(fields, dict):
                user_code = first_non_empty(fields, "user_code")
                txn_id = first_non_empty(fields, "txn_id txnId code id")
                outcome = "Missing user_code"
    return dict(
        event_id=event["event_id"],
        channel=channel,
        outcome="OK" if user_code else outcome,
        user_code=user_code,
        txn_id=txn_id if user_code else None,
    )


def expected_requests(events):
    """Return the accepted events, each merged with its parsed request fields."""
    parsed_events = (event | intake(event) for event in events)
    return [event for event in parsed_events if event["outcome"] == "OK"]
