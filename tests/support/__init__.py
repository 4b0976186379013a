"""Shared test helpers and row-by-row reference implementations of the queries."""

import pytest

pytest.register_assert_rewrite("tests.support.rows")
