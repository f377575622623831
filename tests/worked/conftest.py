"""Fixtures for testing queries on small synthetic datasets against hand-calculated results."""

from collections.abc import Callable

import pytest

from counthouse.registry import Query
from tests.builders import collect_sorted_rows, write_bank


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., list[tuple]]:
    """Return a function that runs a query on the given tables. Rows are sorted and floats rounded to nine places."""

    def run_query(query: Query, **tables: list[dict]) -> list[tuple]:
        rows = collect_sorted_rows(query(spark, write_bank(tmp_path, **tables)))
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query
