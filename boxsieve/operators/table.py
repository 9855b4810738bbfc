"""Per-object decision table for the iterative jobs, evaluating many feature sets per scan."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from boxsieve.frames import arrow_bounded, run_concurrently, session_setting
from boxsieve.functions.blocks import ClassRanges, to_feature_columns
from boxsieve.operators.cohorts import Cohort, summarise_cohorts
from boxsieve.operators.passes import PassResult, PassRequest, run_pass
from boxsieve.operators.rehearsal import (
    PendingQueries,
    PilotSample,
    MeasureQuery,
    SpeculativeEvaluator,
    Search,
)
from boxsieve.sources.dataset import Dataset
from boxsieve.sources.wide import WideDataset
from boxsieve.storage import ScratchDir, repartition_small_input

log = logging.getLogger(__name__)

T = TypeVar("T")

COHORTS_PER_TABLE = 16
PILOT_OBJECTS = 4096
MAX_PILOT_SHARE = 0.5
# Maximum number of pilot-sample ties for which one pass searches for tie-breaking objects.
TIES_PER_PASS = 1024

# The JVM does not JIT-compile methods above this size, which wide rows easily exceed. With this
# limit, Spark splits the generated code instead.
_METHOD_SIZE_LIMIT = ("spark.sql.codegen.hugeMethodLimit", "8000")


def batch_by_features(
    items: Iterable[T], get_features: Callable[[T], Collection[int]], max_features: int
) -> Iterator[tuple[list[T], set[int]]]:
    """Split ``items`` into one or more batches and yield each with its required features.

    A batch requires at most ``max_features`` features in addition to those of its first item.
    """
    batch: list[T] = []
    batch_features: set[int] = set()
    capacity = 0
    for item in items:
        features = get_features(item)
        if batch and len(batch_features.union(features)) > capacity:
            yield batch, batch_features
            batch, batch_features = [], set()
        if not batch:
            capacity = len(features) + max_features
        batch.append(item)
        batch_features.update(features)
    yield batch, batch_features


class DecisionTable:
    """Evaluates feature sets over all objects of a dataset. Use it as a context manager.

    Each entry of ``cohorts`` is a column giving an object's class, or null if the object is
    excluded. This lets several analyses of the same rows, such as folds, share every scan.
    ``on_load`` is called with the first cohort's statistics whenever features have been loaded.
    """

    def __init__(
        self,
        data: Dataset,
        cohorts: Sequence[Column] | None = None,
        features_per_load: int | None = None,
        pilot_objects: int = PILOT_OBJECTS,
        on_load: Callable[[Cohort], None] | None = None,
    ):
        self.data = data
        self.features_per_load = features_per_load or data.features_per_load
        #: The loaded features, the rows that contain them, and their statistics.
        self.features: frozenset[int] = frozenset()
        self.rows: WideDataset | None = None
        self.cohorts: list[Cohort] = []
        #: The first cohort's value count for every feature loaded so far.
        self.n_values: dict[int, int] = {}
        self.n_passes = 0
        class_columns = [F.col("label")] if cohorts is None else cohorts
        self.n_cohorts = len(class_columns)
        self._class_columns = {
            f"class_{i}": column for i, column in enumerate(class_columns)
        }
        self._answers: list[dict[MeasureQuery, float]] = [{} for _ in class_columns]
        self._pilot_objects = pilot_objects
        self._on_load = on_load
        self._scratch = ScratchDir(data.spark)
        self._lasting = ScratchDir(data.spark)
        self._cleanup = ExitStack()

    def __enter__(self) -> DecisionTable:
        self._cleanup.enter_context(self._scratch)
        self._cleanup.enter_context(self._lasting)
        self._cleanup.enter_context(
            session_setting(self.data.spark, *_METHOD_SIZE_LIMIT)
        )
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cleanup.close()

    @property
    def answers(self) -> dict[MeasureQuery, float]:
        """Cached query results for the first cohort. Sums added here are not recomputed."""
        return self._answers[0]

    def load(self, features: Collection[int]) -> DecisionTable:
        """Load ``features`` and compute their statistics, unless they are already loaded."""
        if self._load_rows(features):
            self._summarise()
        return self

    def measure_against(self, labels: Sequence, ranges: dict[int, ClassRanges]) -> None:
        """Use the classes and ranges of a superset of the loaded objects. Do not load afterwards."""
        (cohort,) = self.cohorts
        self.cohorts = [
            cohort._replace(labels=pa.array(labels, cohort.labels.type), ranges=ranges)
        ]

    def features_with_values(self, beside: Collection[int] = ()) -> Iterator[list[int]]:
        """Load all features in batches and yield each batch's features that have any value.

        The features in ``beside`` are loaded with every batch.
        """
        for batch, batch_features in batch_by_features(
            self.data.feature_ids, lambda f: [f], self.features_per_load
        ):
            n_values = self.load(batch_features.union(beside)).cohorts[0].n_values
            yield [feature for feature in batch if n_values[feature]]

    def share(self, count: float) -> float:
        """Return ``count`` as a fraction of the first cohort's objects, or 0 if there are none."""
        return count / max(self.cohorts[0].n_objects, 1)

    def positives(self, *feature_sets: Collection[int]) -> list[int]:
        """Count the first cohort's positive objects for each feature set."""
        counts = self.answer(
            [
                MeasureQuery("positives", frozenset(features))
                for features in feature_sets
            ]
        )
        return [int(count) for count in counts]

    def count(
        self, feature_sets: Iterable[frozenset[int]]
    ) -> dict[frozenset[int], int]:
        """Return the counts from :meth:`positives`, keyed by feature set."""
        distinct_sets = list(dict.fromkeys(feature_sets))
        return dict(zip(distinct_sets, self.positives(*distinct_sets)))

    def answer(self, queries: Sequence[MeasureQuery]) -> list[float]:
        """Evaluate queries on the first cohort, in one pass per batch of loaded features."""
        cache = self.answers
        uncached = [query for query in queries if query not in cache]
        for batch, features in batch_by_features(
            uncached, lambda q: q.features, self.features_per_load
        ):
            self.load(features)._run_pass({0: PendingQueries(set(batch))})
        return [cache[query] for query in queries]

    def solve(self, searches: Sequence[Search]) -> list:
        """Run searches with shared scans and return their exact results. See ``rehearsal``."""
        results = {}
        indices = range(len(searches))
        max_features = self.features_per_load
        for unsolved, features in batch_by_features(
            indices, lambda i: searches[i].features, max_features
        ):
            pilots = self._load_with_pilots(features)
            while unsolved:
                pending: dict[int, PendingQueries] = defaultdict(PendingQueries)
                for index in unsolved:
                    _, run_search, c = searches[index]
                    evaluator = SpeculativeEvaluator(
                        self.cohorts[c], self._answers[c], pilots[c], pending[c]
                    )
                    result = run_search(evaluator)
                    if not evaluator.guessed:
                        results[index] = result
                unsolved = [index for index in unsolved if index not in results]
                for c, pass_result in self._run_pass(pending).items():
                    if pass_result.tie_breakers:
                        pilots[c].add(pass_result.tie_breakers)
        return [results[index] for index in indices]

    def _load_rows(self, features: Collection[int]) -> bool:
        """Prepare ``features`` for efficient scans. Return whether the loaded features changed."""
        if self.rows is not None and self.features.issuperset(features):
            return False
        self.features = frozenset(features)
        if self.data.wide_is_costly:
            if (
                self.rows is not None
                and len(self.data.feature_ids) > self.features_per_load
            ):
                self.data = self.data.cleaned(self._lasting)
            self._scratch.clear()
            self.rows = WideDataset.of_wide(
                self._scratch.write(self.data.wide(features)), features
            )
        elif self.rows is None:
            self.rows = self.data
            repartitioned_df = repartition_small_input(
                self.data.frame, len(features) * self.n_cohorts
            )
            if repartitioned_df is not self.data.frame:
                self.rows = self.data.with_rows(self._scratch.write(repartitioned_df))
        return True

    def _summarise(self) -> None:
        packed_df, positions = self.rows.packed(self.features, self._class_columns)
        self.cohorts = summarise_cohorts(
            packed_df, list(self._class_columns), positions
        )
        self.n_values.update(self.cohorts[0].n_values)
        if self._on_load:
            self._on_load(self.cohorts[0])

    def _load_with_pilots(self, features: Collection[int]) -> list[PilotSample]:
        def collect_sample() -> tuple[pa.Table, dict[int, np.ndarray]]:
            n_objects = max(self.data.classes.n_objects, 1)
            fraction = min(MAX_PILOT_SHARE, self._pilot_objects / n_objects)
            sample = self.rows.with_rows(
                self.rows.frame.sample(fraction=fraction, seed=0)
            )
            packed_df, positions = sample.packed(self.features, self._class_columns)
            rows = arrow_bounded(
                packed_df, "pilot objects", 2 * self._pilot_objects + 1000
            )
            return rows, to_feature_columns(rows["values"], positions)

        summary_jobs = [self._summarise] if self._load_rows(features) else []
        (rows, values), *_ = run_concurrently(
            self.data.spark, collect_sample, *summary_jobs
        )
        return [
            PilotSample(cohort.block(rows, values), cohort.n_objects)
            for cohort in self.cohorts
        ]

    def _run_pass(
        self, pending_by_cohort: Mapping[int, PendingQueries]
    ) -> dict[int, PassResult]:
        """Evaluate the cohorts' pending queries in a single scan of the required columns."""
        max_ties = TIES_PER_PASS // max(len(pending_by_cohort), 1)
        requests = {
            index: PassRequest(
                self.cohorts[index],
                list(pending.questions),
                list(pending.ties)[:max_ties],
            )
            for index, pending in pending_by_cohort.items()
            if pending.questions
        }
        if not requests:
            return {}
        features = set().union(*(request.features for request in requests.values()))
        columns = (request.cohort.column for request in requests.values())
        packed_df, positions = self.rows.packed(
            features, {c: self._class_columns[c] for c in columns}
        )
        results = run_pass(packed_df, positions, requests)
        for index, result in results.items():
            self._answers[index].update(result.answers)
        self.n_passes += 1
        log.debug("pass %d read %d features", self.n_passes, len(features))
        return results
