"""Holds each ready-made query to its documented columns, whichever test happens to run it."""

import re
from functools import wraps
from pathlib import Path

_QUERY_DOCS = (Path(__file__).parents[2] / "docs" / "queries.md").read_text(
    encoding="utf-8"
)

DOCUMENTED_SCHEMAS = dict(
    re.findall(r"^\| `(\w+)` \|.*\| `(.*)` \|$", _QUERY_DOCS, re.MULTILINE)
)
VERIFIED_QUERIES = set()


def with_schema_check(query):
    @wraps(query)
    def run(*arguments, **options):
        result = query(*arguments, **options)
        assert (
            ", ".join(map(" ".join, result.dtypes))
            == DOCUMENTED_SCHEMAS[query.__name__]
        )
        VERIFIED_QUERIES.add(query.__name__)
        return result

    return run
