"""Test every query that has a SQL equivalent against DuckDB on typical, edge-case and empty tables."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from cyclelens.sources.storage import checkpoint
from tests.helpers import assert_matches_sql, paths_for_large_data

AREAS = (
    "telemetry",
    "machining",
    "features",
    "labels",
    "reports",
    "preparation",
    "evaluation",
    "live",
)


def find_query_sql_pairs():
    """Yield (name, (query, sql)) for each query with a matching constant in its sibling `_sql` module."""
    for area in AREAS:
        queries, statements = (
            importlib.import_module(f"cyclelens.queries.{area}{suffix}")
            for suffix in ("", "_sql")
        )
        for name, query in inspect.getmembers(queries, inspect.isfunction):
            if not name.startswith("_") and hasattr(statements, name.upper()):
                yield name, (query, getattr(statements, name.upper()))


QUERY_SQL_PAIRS = dict(find_query_sql_pairs())


@pytest.fixture(
    scope="module",
    params=["small_dir", "awkward_dir", "empty_dir", "awkward_dir as if huge"],
)
def outcomes(spark, request):
    """Return the data directory and a completed future per query. The queries are small, so they run concurrently."""
    fixture_name, _, simulate_large = request.param.partition(" ")
    data_dir = request.getfixturevalue(fixture_name)

    def run(query):
        return checkpoint(query(spark, data_dir))

    with (
        paths_for_large_data(spark) if simulate_large else nullcontext()
    ), ThreadPoolExecutor(6) as pool:
        return data_dir, {
            name: pool.submit(run, query)
            for name, (query, _) in QUERY_SQL_PAIRS.items()
        }


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_reference_sql(outcomes, name):
    data_dir, futures = outcomes
    assert_matches_sql(futures[name].result(), QUERY_SQL_PAIRS[name][1], data_dir)
