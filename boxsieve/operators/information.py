"""Boundary information: how well a feature set separates the objects that it leaves ambiguous.

It is the sum of the boundary objects' memberships in their own class, divided by the total number
of objects. A set's dependency plus its information is therefore at most 1.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from boxsieve.frames import create_local_df
from boxsieve.operators.dependency import Subsets
from boxsieve.operators.rehearsal import MeasureQuery
from boxsieve.operators.table import DecisionTable
from boxsieve.sources.dataset import Dataset
from boxsieve.storage import create_paged_frame

# Floating-point summation order is nondeterministic, so scores within this tolerance are tied.
SCORE_TOLERANCE = 1e-12


class SetScore(NamedTuple):
    n_boundary: int
    dependency: float
    information: float


def score_sets(
    table: DecisionTable, feature_sets: Sequence[Collection[int]]
) -> list[SetScore]:
    """Compute the dependency and boundary information of all feature sets in one pass."""
    measures = ("positives", "boundary_weights")
    sums = table.answer(
        [
            MeasureQuery(name, frozenset(features))
            for features in feature_sets
            for name in measures
        ]
    )
    n_objects = table.cohorts[0].n_objects
    return [
        SetScore(
            n_objects - int(n_positive), table.share(n_positive), table.share(weight)
        )
        for n_positive, weight in zip(sums[::2], sums[1::2])
    ]


def boundary_information(data: Dataset, subsets: Subsets) -> DataFrame:
    """Score each subset. Returns subset_name, n_boundary and information."""
    with DecisionTable(data) as table:
        scores = score_sets(table, list(subsets.values()))
    rows = (
        (name, score.n_boundary, score.information)
        for name, score in zip(subsets, scores)
    )
    schema = "subset_name string, n_boundary bigint, information double"
    return create_local_df(data.spark, rows, schema)


def feature_ranking(data: Dataset) -> DataFrame:
    """Rank non-empty features by the sum of their relevance and boundary information.

    Returns feature_id, relevance, information, score and score_rank. Tied scores share a rank.
    """
    rows = []
    with DecisionTable(data) as table:
        for features in table.features_with_values():
            scores = score_sets(table, [{feature} for feature in features])
            for feature, (_, relevance, information) in zip(features, scores):
                rows.append((feature, relevance, information, relevance + information))
    sorted_scores = sorted(row[-1] for row in rows)

    def get_rank(score: float) -> int:
        first_higher = bisect_left(
            sorted_scores, True, key=lambda s: s - score > SCORE_TOLERANCE
        )
        return 1 + len(sorted_scores) - first_higher

    return create_paged_frame(
        data.spark,
        ((*row, get_rank(row[-1])) for row in rows),
        "feature_id bigint, relevance double, information double, score double, score_rank bigint",
    )
