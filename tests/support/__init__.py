"""Test data builders, comparison helpers and row-by-row reference implementations of the jobs."""

import pytest

pytest.register_assert_rewrite("tests.support.tables")
