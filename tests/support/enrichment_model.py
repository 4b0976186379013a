"""Row-by-row reference implementation of the address enrichment checks."""

from collections import Counter
from datetime import datetime, timedelta
from operator import itemgetter

from tests.support import intake_model
from tests.support.intake_model import load
from tidegate.plans import DEFAULT_AS_OF
from tidegate.schemas import ADDRESS_CHECKS

EXPLORER_NAMES = dict(
    BTC="bitcoin", ETH="ethereum", TRX="tron", LTC="litecoin", BCH="bitcoin-cash"
)

check_key = itemgetter(*ADDRESS_CHECKS.key)


def latest(replies, service, *key_columns):
    sorted_replies = sorted(replies, key=itemgetter("reply_id"))
    latest_by_key = {
        tuple(r[name] for name in key_columns): r
        for r in sorted_replies
        if r["service"] == service
    }
    return {key: reply for key, reply in latest_by_key.items() if None not in key}


def get_body_field(reply, name, expected_type, *other_types):
    """Extract and type-check a field of the reply body, returning ``(value, error)``."""
    status = reply["http_status"]
    body = load(reply["body"])
    if reply["error"] is not None or status is None:
        return expected_type(), "EXC_" + (
            "no_reply" if reply["error"] is None else reply["error"]
        )
    if status != 200:
        return expected_type(), ("HTTP_" if status // 100 == 2 else "HTTPError_") + str(
            status
        )
    value = body.get(name, expected_type()) if isinstance(body, dict) else None
    return (
        (value, None)
        if isinstance(value, (expected_type, *other_types))
        else (expected_type(), "EXC_bad_body")
    )


def outcome(error, **values):
    return dict(values, status="ERROR" if error else "CHECKED", last_error=error)


def expected_screenings(replies):
    screenings = {}
    for (address,), reply in latest(replies, "SCREENING", "address").items():
        hits, error = get_body_field(reply, "identifications", list, dict, str)
        screenings[address] = outcome(error, is_sanctioned=bool(hits))
    return screenings


def first_seen(value):
    """Parse the first-seen time from a wallet entry, returning ``(timestamp, error)``."""
    for aliases in (
        ("address", "address_data"),
        ("first_seen_receiving", "first_seen"),
    ):
        if value and not isinstance(value, dict):
            return None, "EXC_bad_body"
        value = next(filter(None, map((value or {}).get, aliases)), None)
    try:
        timestamp = datetime.fromisoformat(value)
    except (TypeError, ValueError):
        return None, None
    return (timestamp, None) if timestamp.tzinfo else (None, "EXC_no_zone")


def expected_wallet_ages(replies):
    wallet_ages = {}
    for key, reply in latest(replies, "EXPLORER", "chain", "address").items():
        wallets, error = get_body_field(reply, "data", dict)
        first_seen_at, error = (
            (None, error) if error else first_seen(wallets.get(key[1]))
        )
        age_hours = (
            None
            if error
            else (DEFAULT_AS_OF - (first_seen_at or DEFAULT_AS_OF)) / timedelta(hours=1)
        )
        wallet_ages[key] = outcome(
            error, destination_age_hours=age_hours, first_seen_at=first_seen_at
        )
    return wallet_ages


def get_due_reason(stored_check):
    match stored_check:
        case None:
            return "MISSING"
        case {"status": None | "" | "PENDING" | "ERROR"}:
            return "STATUS"
        case {"last_checked_at": None}:
            return "UNDATED"
    return (
        "STALE"
        if DEFAULT_AS_OF - stored_check["last_checked_at"] > timedelta(days=1)
        else None
    )


def expected_due_checks(events, checks):
    checks_by_key = {check_key(row): row for row in checks}
    request_counts = Counter(
        (row["address"], row["chain"]) for row in intake_model.rows(events)
    )
    return [
        dict(
            destination_address=address,
            chain=chain,
            check_kind=kind,
            reason=reason,
            explorer_chain=EXPLORER_NAMES.get(chain) if kind == "AGE" else None,
            n_requests=n_requests,
        )
        for (address, chain), n_requests in request_counts.items()
        for kind in ("SANCTIONS", "AGE")
        if address is not None
        and (reason := get_due_reason(checks_by_key.get((address, chain, kind))))
    ]


def refreshed(events, checks, replies):
    checks_by_key = {check_key(row): row for row in checks}
    screenings = expected_screenings(replies)
    wallet_ages = expected_wallet_ages(replies)
    for due_check in expected_due_checks(events, checks):
        address, chain, kind = key = check_key(due_check)
        if kind == "SANCTIONS":
            updates = screenings.get(
                address, outcome("EXC_no_reply", is_sanctioned=False)
            )
        else:
            default_error = (
                "EXC_no_reply"
                if due_check["explorer_chain"]
                else f"UNMAPPED_CHAIN_{chain}"
            )
            updates = wallet_ages.get(
                (due_check["explorer_chain"], address), outcome(default_error)
            )
            if existing_first_seen := checks_by_key.get(key, {}).get("first_seen_at"):
                updates = updates | {"first_seen_at": existing_first_seen}
        base_row = dict.fromkeys(ADDRESS_CHECKS.names) | dict(
            zip(ADDRESS_CHECKS.key, key)
        )
        checks_by_key[key] = base_row | updates | {"last_checked_at": DEFAULT_AS_OF}
    return list(checks_by_key.values())
