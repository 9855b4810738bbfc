"""Incremental feature selection that matches a full recomputation as a store's values change.

Decisions depend only on sums over the objects, so these are persisted with the class ranges. A
late-arriving value that changes no range affects only its own object's contribution to each count,
so counts are updated from the changed objects alone. Decisions are then replayed on the saved sums.
Full features are loaded only for the remaining cases: sets containing a feature whose ranges
changed, swap comparisons whose class centers changed, and anything downstream of a new feature or
a changed decision.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import suppress
from itertools import accumulate, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsieve.frames import arrow_bounded, collect_bounded, create_local_df, union_all
from boxsieve.functions.blocks import Block, ClassRanges, as_values, split_into_blocks
from boxsieve.functions.values import is_in_ids
from boxsieve.operators.cohorts import Cohort
from boxsieve.operators.rehearsal import MeasureQuery
from boxsieve.operators.table import DecisionTable, batch_by_features
from boxsieve.plans.rules import Decision, SelectionRules, Selection
from boxsieve.plans.runs import SelectionRun, complete_runs
from boxsieve.plans.selector import decision_trace, selected_features
from boxsieve.plans.store import FeatureStore
from boxsieve.sources.dataset import OBJECT_KEY, Classes
from boxsieve.storage import CommitLog, materialize

#: Above this many changed values per object, recomputing is as cheap as an incremental update.
MAX_CORRECTED_SHARE = 0.25

_SUMS_SCHEMA = "measure string, features array<bigint>, total double"
_RANGES_SCHEMA = "feature_id bigint, lo array<double>, hi array<double>"


class LiveSelection:
    """Updates a selection on each merge into one store, for a fixed set of objects."""

    def __init__(
        self, commit_log: CommitLog, objects: DataFrame, rules: SelectionRules
    ):
        """Restore the sums committed to the store's ``commit_log``, if any."""
        self._objects = objects
        self._classes = Classes(objects)
        self._rules = rules
        self._sums: dict[MeasureQuery, float] = {}
        with suppress(FileNotFoundError):
            for measure, features, total in collect_bounded(
                commit_log.table("sums"), "measured sets"
            ):
                self._sums[MeasureQuery(measure, frozenset(features))] = total

    def follow(
        self, store: FeatureStore, change_counts: Mapping[int, int]
    ) -> dict[str, DataFrame]:
        """Update the selection for a staged merge and return the tables to commit with it."""
        spark = store.ledger.spark
        data = store.dataset(self._objects)
        data.classes = self._classes
        valid_sums = self._corrected(store, change_counts, data.features_per_load)
        range_collector = _RangeCollector(
            store.ledger, {f for query in valid_sums for f in query.features}
        )

        def record_load(cohort: Cohort) -> None:
            range_collector.note(cohort)
            empty_features = (
                feature for feature, n in cohort.n_values.items() if not n
            )
            table.answers.update(
                dict.fromkeys(map(_empty_feature_query, empty_features), 0.0)
            )

        with DecisionTable(data, on_load=record_load) as table:
            table.answers.update(valid_sums)
            while (replay := _DecisionReplay(table, self._rules, self._sums)).open:
                if replay.is_lost:
                    complete_runs(table, [replay.rest()])
                else:
                    table.answer(list(replay.open))
        self._sums = replay.used
        sum_rows = (
            (measure, sorted(features), total)
            for (measure, features), total in self._sums.items()
        )
        return {
            "selected": selected_features(spark, Selection.after(replay.decisions)),
            "trace": decision_trace(spark, replay.decisions),
            "sums": create_local_df(spark, sum_rows, _SUMS_SCHEMA).coalesce(1),
            **range_collector.tables(),
        }

    def _corrected(
        self,
        store: FeatureStore,
        change_counts: Mapping[int, int],
        features_per_load: int,
    ) -> dict[MeasureQuery, float]:
        """Return the saved sums that are valid after a merge, updated incrementally where possible.

        Everything after a new feature is recomputed anyway, so updating it would save nothing. Nor
        would updating more values than a class has objects, since some will change a range. An
        update also runs its own Spark jobs, so it must avoid loading more features than are already
        in ``to_reload``. Otherwise the affected features join that load, which at most doubles it.
        """
        measured = takewhile(
            lambda feature: _single_feature_query(feature) in self._sums,
            sorted(change_counts),
        )
        measured = sorted(measured, key=change_counts.get)
        budget = self._classes.n_objects / max(
            len(self._classes), 1 / MAX_CORRECTED_SHARE
        )
        updatable = {
            f
            for f, n in zip(measured, accumulate(map(change_counts.get, measured)))
            if n <= budget
        }
        valid_sums, affected_queries = {}, []
        for query, total in self._sums.items():
            changed = {
                feature for feature in query.features if feature in change_counts
            }
            if not changed:
                valid_sums[query] = total
            elif query.measure == "positives" and changed <= updatable:
                affected_queries.append(query)

        to_reload = change_counts.keys() - updatable
        if len(
            {f for query in affected_queries for f in query.features} - to_reload
        ) <= len(to_reload):
            return valid_sums
        batches = batch_by_features(
            affected_queries, lambda query: query.features, features_per_load
        )
        for queries, features in batches:
            ranges = _read_saved_ranges(store.ledger, features)
            revisions_df = store.revisions(updatable & features, features)
            deltas = _compute_positive_deltas(
                revisions_df, self._classes.labels, ranges, queries
            )
            valid_sums |= {
                query: self._sums[query] + delta for query, delta in deltas.items()
            }
        return valid_sums


def _single_feature_query(feature: int) -> MeasureQuery:
    return MeasureQuery("positives", frozenset([feature]))


def _empty_feature_query(feature: int) -> MeasureQuery:
    """Return the sentinel key in the sums that marks a feature as empty, so it is skipped."""
    return MeasureQuery("no_value", frozenset([feature]))


class _MissingMeasureError(Exception):
    """Raised when the rules query a feature set that has never been measured."""


class _DecisionReplay:
    """Replays decisions from a table's cached results, collecting unresolved queries in ``open``.

    Stale sums serve as estimates, to discover which other queries are needed if no decision
    changes. If a query has no stale sum either, the replay stops and sets ``is_lost``.
    """

    def __init__(
        self,
        table: DecisionTable,
        rules: SelectionRules,
        stale_sums: Mapping[MeasureQuery, float],
    ):
        self.n_objects = table.data.classes.n_objects
        self.decisions: list[Decision] = []
        self.used: dict[MeasureQuery, float] = {}
        self.open: dict[MeasureQuery, None] = {}
        self.is_lost = False
        self._known = table.answers
        self._outdated = stale_sums
        self._rules = rules
        self._features, selection = [], Selection()
        for feature in table.data.feature_ids:
            if _empty_feature_query(feature) in self._known:
                self.used[_empty_feature_query(feature)] = 0.0
            else:
                self._features.append(feature)
        try:
            for feature in self._features:
                selection, decision = rules.decide(self, selection, feature)
                if not self.open:
                    self.decisions.append(decision)
        except _MissingMeasureError:
            self.is_lost = True

    def rest(self) -> SelectionRun:
        """Return a run over the undecided features, including any cached relevance scores."""
        pending = self._features[len(self.decisions) :]
        selection = Selection.after(self.decisions)
        counts = {
            f: self._known[_single_feature_query(f)]
            for f in pending
            if _single_feature_query(f) in self._known
        }
        relevance = {
            feature: count / self.n_objects for feature, count in counts.items()
        }
        return SelectionRun(
            pending, self._rules, selection=selection, relevance=relevance
        )

    def positives(self, *feature_sets: Collection[int]) -> list[float]:
        return [
            self._recall(MeasureQuery("positives", frozenset(features)))
            for features in feature_sets
        ]

    def boundary_weights(self, *feature_sets: Collection[int]) -> list[float]:
        return [
            self._recall(MeasureQuery("boundary_weights", frozenset(features)))
            for features in feature_sets
        ]

    def _recall(self, query: MeasureQuery) -> float:
        if query in self._known:
            return self.used.setdefault(query, self._known[query])
        self.open[query] = None
        if query not in self._outdated:
            raise _MissingMeasureError
        return self._outdated[query]


class _RangeCollector:
    """Collects the class ranges of loaded features, unless their saved ranges are still valid."""

    def __init__(self, commit_log: CommitLog, valid_features: set[int]):
        self._ledger = commit_log
        self._standing = valid_features
        self._noted: set[int] = set()
        self._parts: list[DataFrame] = []

    def note(self, cohort: Cohort) -> None:
        """Record a cohort's new ranges, keeping only the latest load in memory."""
        if features := cohort.ranges.keys() - self._standing - self._noted:
            self._noted |= features
            rows = ((f, cohort.ranges[f].lo, cohort.ranges[f].hi) for f in features)
            latest_df = create_local_df(
                self._ledger.spark, rows, _RANGES_SCHEMA
            ).coalesce(1)
            self._parts[-1:] = [*map(materialize, self._parts[-1:]), latest_df]

    def tables(self) -> dict[str, DataFrame]:
        """Return the next version of the ``ranges`` table, if any new ranges were recorded."""
        if not self._noted:
            return {}
        parts = list(self._parts)
        if self._standing:
            parts.append(
                self._ledger.table("ranges").filter(
                    is_in_ids("feature_id", self._standing)
                )
            )
        return {"ranges": union_all(parts)}


def _read_saved_ranges(
    commit_log: CommitLog, features: Collection[int]
) -> dict[int, ClassRanges]:
    """Read the saved class ranges. Centers are NaN because every new value changes them."""
    rows = arrow_bounded(
        commit_log.table("ranges").filter(is_in_ids("feature_id", features)), "features"
    )
    ids, lows, highs = (column.to_numpy() for column in rows.columns)
    return {
        f: ClassRanges(lo, hi, lo * np.nan)
        for f, lo, hi in zip(ids.tolist(), lows, highs)
    }


def _compute_positive_deltas(
    revisions_df: DataFrame,
    labels: Sequence,
    ranges: Mapping[int, ClassRanges],
    queries: list[MeasureQuery],
) -> dict[MeasureQuery, int]:
    """Compute the net change in each feature set's positive count over the revised objects.

    A set is omitted if one of its features gains a value outside its class range or loses a value
    at a range bound, since the new range may affect any other object.
    """
    features = sorted(ranges)
    feature_sets = [query.features for query in queries]
    lows, highs = (
        np.array([ranges[feature][bound] for feature in features]) for bound in range(2)
    )

    def compute_partition_deltas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        deltas = np.zeros(len(feature_sets), np.int64)
        n_range_changes = np.zeros(len(features), np.int64)
        for rows in split_into_blocks(batches, 4 * len(features), len(labels)):
            class_idx = pc.index_in(
                rows["label"], pa.array(labels, rows["label"].type)
            ).to_numpy()
            ids, *values = rows["cells"].flatten().flatten()
            object_idx = np.repeat(np.arange(len(rows)), rows["cells"].value_lengths())
            before, after = snapshots = np.full((2, len(features), len(rows)), np.nan)
            snapshots[:, np.searchsorted(features, ids), object_idx] = [
                *map(as_values, values)
            ]
            old, new = (
                Block(class_idx, len(labels), dict(zip(features, snapshot)), ranges)
                for snapshot in snapshots
            )
            deltas += np.subtract(
                new.positives(*feature_sets), old.positives(*feature_sets)
            )
            lo = lows[:, class_idx]
            hi = highs[:, class_idx]
            is_missing = np.isnan(after)
            at_bound = (before == lo) | (before == hi)
            in_range = (lo <= after) & (after <= hi)
            n_range_changes += np.where(is_missing, at_bound, ~in_range).sum(axis=1)
        partial_sums = np.append(deltas, n_range_changes)
        yield pa.record_batch(
            {"slot": np.arange(len(partial_sums)), "part": partial_sums}
        )

    cells = F.expr("collect_list(struct(bigint(feature_id), before, after)) AS cells")
    partials_df = (
        revisions_df.groupBy(OBJECT_KEY)
        .agg(cells)
        .mapInArrow(compute_partition_deltas, "slot long, part long")
    )
    totals = dict(
        collect_bounded(partials_df.groupBy("slot").sum("part"), "measured sets")
    )
    invalidated = {
        feature
        for slot, feature in enumerate(features, len(feature_sets))
        if totals.get(slot)
    }
    return {
        query: totals.get(slot, 0)
        for slot, query in enumerate(queries)
        if invalidated.isdisjoint(query.features)
    }
