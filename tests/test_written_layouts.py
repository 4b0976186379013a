"""Check that every query's output matches its documented schema exactly."""

import pytest

from tests.support import layouts
from tidegate.cli import discover_queries


def test_every_query_is_documented():
    assert layouts.DOCUMENTED_SCHEMAS.keys() == discover_queries().keys()


@pytest.mark.parametrize("name", layouts.DOCUMENTED_SCHEMAS)
def test_output_schema_matches_documentation(spark, tiny, name):
    if name not in layouts.VERIFIED_QUERIES:
        discover_queries()[name](spark, tiny.path)
    assert name in layouts.VERIFIED_QUERIES
