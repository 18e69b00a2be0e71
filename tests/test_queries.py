"""Test every exact query against its reference SQL, on both sample and edge-case tables."""

from __future__ import annotations

import importlib

import pytest

from emberlake.queries import catalog, estimates
from tests.comparison import assert_matches_sql


def get_exact_query_cases() -> list:
    """Pair each exact query with the SQL constant of the same name in its sibling `_sql` module."""
    return [
        pytest.param(
            query,
            getattr(importlib.import_module(f"{module.__name__}_sql"), name.upper()),
            id=name,
        )
        for module in catalog.QUERY_MODULES
        if module is not estimates
        for name, query in catalog.get_module_queries(module).items()
    ]


@pytest.mark.parametrize(("query", "sql"), get_exact_query_cases())
def test_query_matches_sql_on_sample_tables(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("query", "sql"), get_exact_query_cases())
def test_query_matches_sql_on_edge_case_tables(spark, awkward_dir, query, sql):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
