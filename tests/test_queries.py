"""Test each query with an exact result against its reference SQL or the brute-force model."""

from __future__ import annotations

import inspect

import pytest
from boxsieve.queries import evaluation, inputs, measures, selection, swaps
from boxsieve.queries.sql import load_statement
from tests.expected import BruteForce, assert_rows_equal
from tests.shapes import validate_and_collect_rows

QUERIES = {
    name: query
    for module in (selection, measures, swaps, inputs, evaluation)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
# These queries have more than one valid result. See test_open_results.py.
OPEN_ENDED_QUERIES = {
    "largest_redundant_subset",
    "classifier_on_selection",
    "neighbor_validation",
}
EXACT_QUERIES = [
    name
    for name in QUERIES
    if name not in OPEN_ENDED_QUERIES and not name.startswith("approx_")
]


def assert_query_matches_reference(spark, name, tables):
    brute_force = getattr(BruteForce(tables), name, None)
    expected = brute_force() if brute_force else tables.sql(load_statement(name))
    assert_rows_equal(
        validate_and_collect_rows(name, QUERIES[name](spark, tables.folder)), expected
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - EXACT_QUERIES))
def test_non_exact_query_matches_schema(spark, name, given, given_dirty):
    for tables in given_dirty or [given]:
        assert validate_and_collect_rows(name, QUERIES[name](spark, tables.folder))


@pytest.mark.parametrize(
    "name",
    [
        "decision_trace",
        "select_from_matrix",
        "select_from_probes",
        "feature_relevance",
        "sparse_feature_relevance",
        "subset_dependency",
        "eliminate_redundancy",
        "greedy_forward_selection",
    ],
)
def test_single_class_puts_all_objects_in_positive_region(spark, name, one_class):
    assert_query_matches_reference(spark, name, one_class)
