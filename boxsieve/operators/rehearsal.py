"""Speculative evaluation: predict a search's queries so that one pass can evaluate them all.

A search over feature sets issues queries sequentially, each depending on the previous result.
Running a Spark job per query would scan the objects hundreds of times. Instead, the search runs
speculatively on a small pilot sample, and one pass evaluates all the queries it issued. The search
is then rerun on the cached results. On a cache miss, it continues speculatively from that point.

Most mispredictions are false ties between two sets, caused by the pilot sample lacking the rare
objects that distinguish them. Each pass therefore also collects a few such objects, which are
added to the pilot sample.

A run is accepted only if it used exact results throughout. The pilot sample affects the number of
passes, but never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from boxsieve.functions.blocks import Block
from boxsieve.operators.cohorts import Cohort

#: Two feature sets with the same number of positive objects in the pilot sample.
Tie = tuple[frozenset[int], frozenset[int]]


class MeasureQuery(NamedTuple):
    """A sum over a cohort's objects. ``measure`` names the ``Block`` method that computes it."""

    measure: str
    features: frozenset[int]

    def put_to(self, block: Block) -> float:
        return getattr(block, self.measure)(self.features)[0]


@dataclass
class PendingQueries:
    """The unresolved queries and ties from speculative runs on one cohort."""

    questions: set[MeasureQuery] = field(default_factory=set)
    ties: set[Tie] = field(default_factory=set)


class PilotSample:
    """A sample weighted to represent a whole cohort, plus tie-breaking objects with weight 1."""

    def __init__(self, sample: Block, n_objects: int):
        self._n_objects = n_objects
        self._weighted = [(sample, n_objects / max(sample.n_objects, 1))]

    def add(self, tie_breakers: Block) -> None:
        self._weighted.append((tie_breakers, 1.0))

    def n_ambiguous(self, features: Collection[int]) -> float:
        """Estimate the size of a feature set's boundary region."""
        return sum(
            weight * (block.n_objects - block.positives(features)[0])
            for block, weight in self._weighted
        )

    def boundary_weight(self, features: Collection[int]) -> float:
        return sum(
            weight * block.boundary_weights(features)[0]
            for block, weight in self._weighted
        )


class SpeculativeEvaluator:
    """Evaluates queries for one search run from cached results, falling back to pilot estimates.

    Sets queried together are compared, so their results are either all exact or all estimated.
    """

    def __init__(
        self,
        cohort: Cohort,
        cache: Mapping[MeasureQuery, float],
        pilot: PilotSample,
        pending: PendingQueries,
    ):
        self.n_objects = cohort.n_objects
        #: The number of values of each loaded feature.
        self.n_values = cohort.n_values
        #: Whether any result so far was estimated. While False, the search's progress is final.
        self.guessed = False
        self._known = cache
        self._pilot = pilot
        self._agenda = pending
        # Ratio of the exact to the estimated boundary size, from the last time both were known.
        self._correction = 1.0

    def positives(self, *feature_sets: Collection[int]) -> list[float]:
        exact = self._look_up("positives", feature_sets)
        if None not in exact:
            return exact
        estimates = [self._pilot.n_ambiguous(features) for features in feature_sets]
        self._agenda.ties.update(
            (frozenset(feature_sets[0]), frozenset(other))
            for other, estimate in zip(feature_sets[1:], estimates[1:])
            if estimate == estimates[0]
        )
        if exact[0] is not None and exact[0] < self.n_objects and estimates[0] > 0:
            self._correction = (self.n_objects - exact[0]) / estimates[0]
        return [self.n_objects - self._correction * estimate for estimate in estimates]

    def boundary_weights(self, *feature_sets: Collection[int]) -> list[float]:
        exact = self._look_up("boundary_weights", feature_sets)
        return (
            exact
            if None not in exact
            else [self._pilot.boundary_weight(s) for s in feature_sets]
        )

    def _look_up(
        self, measure: str, feature_sets: Sequence[Collection[int]]
    ) -> list[float | None]:
        """Return the cached results (None on a miss), and record the misses as pending."""
        queries = [
            MeasureQuery(measure, frozenset(features)) for features in feature_sets
        ]
        if cache_misses := {query for query in queries if query not in self._known}:
            self.guessed = True
            self._agenda.questions |= cache_misses
        return [self._known.get(query) for query in queries]


class Search(NamedTuple):
    """A procedure that evaluates subsets of ``features`` to get a result. It is run repeatedly."""

    features: Collection[int]
    run: Callable[[SpeculativeEvaluator], object]
    cohort: int = 0
