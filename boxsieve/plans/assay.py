"""Feature selection for very wide data, with many features and few objects.

Spark scores every probe, and the relevance threshold filters out most of them. The decision on each
remaining *candidate* depends on earlier ones only through the selection, which rarely changes.
Tasks therefore evaluate all pending candidates against the current selection, up to the first one
that changes it. From there, one small page is collected and evaluated sequentially, since changes
tend to come in bursts. The amount of data collected thus scales with the number of changes rather
than the number of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxsieve.frames import union_all
from boxsieve.functions.blocks import Block, split_into_blocks
from boxsieve.operators.probes import measure_probes
from boxsieve.plans.rules import DEFAULT_RULES, Decision, SelectionRules, Selection
from boxsieve.plans.selector import (
    TRACE_SCHEMA,
    decision_trace,
    irrelevant_trace,
    selected_features,
)
from boxsieve.sources.assay import Samples
from boxsieve.storage import CommitLog, ScratchDir, materialize

PAGE_PROBES = 256
MAX_PAGE_VALUES = 2_000_000
# A page also includes probes that would pass the threshold after this many weak members are added.
GROWTH_ALLOWANCE = 3

ProbeBatch = tuple[int, ...]


def with_relevance(
    probes_df: DataFrame, samples: Samples, order: Sequence[str]
) -> DataFrame:
    """Score the probes of a table or stream, keeping their readings and their arrival order.

    ``order`` lists the bigint columns that define that order. The last one is ``probe_id``.
    """
    readings_df = probes_df.selectExpr(
        *order, f"slice(readings, 1, {samples.width}) AS readings"
    )
    return measure_probes(readings_df, samples, ["relevance"], readings_df.columns)


def store_scores(scored_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Write the output of :func:`with_relevance`, sorted so scans can skip low-relevance probes.

    A probe with zero relevance never passes the threshold, so its readings are set to null.
    """
    readings = F.when(F.col("relevance") > 0, F.col("readings"))
    return scratch.write(
        scored_df.withColumn("readings", readings).sortWithinPartitions("relevance")
    )


@dataclass
class ProbeSelector:
    """Tracks the selected probes and their values, which later decisions need."""

    samples: Samples
    rules: SelectionRules = DEFAULT_RULES
    selection: Selection = field(default_factory=Selection)
    values: dict[int, np.ndarray] = field(default_factory=dict)
    #: The decisions that changed the selection.
    changes: list[Decision] = field(default_factory=list)
    n_fetched: int = 0

    def advance(
        self, scored_df: DataFrame, order: Sequence[str], page_size: int = PAGE_PROBES
    ) -> DataFrame:
        """Evaluate rows from :func:`with_relevance`; return the trace of those above the threshold."""
        with ScratchDir(scored_df.sparkSession) as scratch:
            return self.advance_stored(
                store_scores(scored_df, scratch), order, page_size
            )

    def advance_stored(
        self, stored_df: DataFrame, order: Sequence[str], page_size: int = PAGE_PROBES
    ) -> DataFrame:
        """Like :meth:`advance`, for a table written by :func:`store_scores`."""
        page_size = max(1, min(page_size, MAX_PAGE_VALUES // self.samples.width))
        sort_key, decisions, lookahead_dfs = F.array(*order), [], []
        pending_df = stored_df
        while True:
            min_threshold = self._lowest_likely_threshold()
            candidates_df = pending_df.where(
                F.col("relevance") > min_threshold
            ).orderBy(*order)
            page = candidates_df.limit(page_size).toArrow()
            self.n_fetched += len(page)
            for last_key, decision in self._settle(page, order):
                decisions += [decision] if decision else []
                if self.selection.threshold < min_threshold:
                    break
            if len(page) < page_size and self.selection.threshold >= min_threshold:
                break
            lookahead_df = self._look_ahead(
                stored_df.where(sort_key > F.lit(list(last_key))), order
            )
            (first_change_key,) = lookahead_df.where("kept").agg(F.min("turn")).first()
            if first_change_key is None:
                lookahead_dfs.append(lookahead_df)
                break
            lookahead_dfs.append(
                lookahead_df.where(F.col("turn") < F.lit(first_change_key))
            )
            pending_df = stored_df.where(sort_key >= F.lit(first_change_key))
        self.changes += (decision for decision in decisions if decision.kept)
        trace_dfs = (df.drop("turn").distinct() for df in lookahead_dfs)
        return union_all(
            [decision_trace(stored_df.sparkSession, decisions), *trace_dfs]
        )

    def _lowest_likely_threshold(self) -> float:
        dependency = self.selection.dependency
        can_grow = dependency < 1
        return dependency / (len(self.selection.members) + GROWTH_ALLOWANCE * can_grow)

    def _look_ahead(self, pending_df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Evaluate each partition's candidates in order until one would change the selection."""
        schema = StructType.fromDDL(f"turn array<bigint>, {TRACE_SCHEMA}")
        row_type = pa.struct(to_arrow_schema(schema))

        def evaluate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_selector = replace(self)
            for page in split_into_blocks(
                batches, self.samples.width, self.samples.n_classes
            ):
                rows = []
                for sort_key, decision in local_selector._settle(page, order):
                    rows += [(sort_key, *decision)] if decision else []
                    if local_selector.selection != self.selection:
                        break
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                if local_selector.selection != self.selection:
                    return

        candidates_df = pending_df.where(F.col("relevance") > self.selection.threshold)
        return materialize(
            candidates_df.sortWithinPartitions(*order).mapInArrow(
                evaluate_partition, schema
            )
        )

    def _settle(
        self, page: pa.Table | pa.RecordBatch, order: Sequence[str]
    ) -> Iterator[tuple[ProbeBatch, Decision | None]]:
        """Yield the sort key and decision for each distinct probe of a sorted page.

        The decision is None if the probe's relevance does not exceed the threshold.
        """
        sort_keys = zip(*(page[name].to_pylist() for name in order))
        readings = zip(
            page["probe_id"].to_pylist(), self.samples.values(page["readings"])
        )
        values = self.values | dict(readings)
        block = Block(self.samples.own, self.samples.n_classes, values)
        for sort_key, relevance in dict(
            zip(sort_keys, page["relevance"].to_pylist())
        ).items():
            decision = None
            if relevance > self.selection.threshold:
                self.selection, decision = self.rules.decide(
                    block, self.selection, sort_key[-1], relevance
                )
                self.values = {probe: values[probe] for probe in self.selection.members}
            yield sort_key, decision


def select_from_probes(
    probes_df: DataFrame,
    samples: Samples,
    output_path: str | None = None,
    rules: SelectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Evaluate the probes in id order and return the selected ones: probe_id, relevance, dependency.

    If ``output_path`` is given, the result is also committed there as the ``selected`` table.
    """
    selector = ProbeSelector(samples, rules)
    selector.advance(with_relevance(probes_df, samples, ["probe_id"]), ["probe_id"])
    selected_df = selected_features(probes_df.sparkSession, selector.selection)
    selected_df = selected_df.withColumnRenamed("feature_id", "probe_id")
    if output_path is not None:
        CommitLog(probes_df.sparkSession, output_path).commit({"selected": selected_df})
    return selected_df


def audit_probes(
    probes_df: DataFrame,
    samples: Samples,
    output_path: str,
    rules: SelectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Commit the decision on every probe to ``output_path`` as the ``trace`` table and return it.

    Probes that fail the relevance check are included, with the threshold in effect at the time.
    A probe without any value has relevance 0.
    """
    selector = ProbeSelector(samples, rules)
    commit_log = CommitLog(probes_df.sparkSession, output_path)
    with ScratchDir(probes_df.sparkSession) as scratch:
        stored_df = store_scores(
            with_relevance(probes_df, samples, ["probe_id"]), scratch
        )
        relevant_trace_df = selector.advance_stored(stored_df, ["probe_id"])
        scores_df = (
            probes_df.selectExpr("probe_id AS feature_id", "0D AS relevance")
            .union(stored_df.select("probe_id", "relevance"))
            .groupBy("feature_id")
            .agg(F.expr("max(relevance) AS relevance"))
        )
        trace_df = irrelevant_trace(scores_df, selector.changes).unionByName(
            relevant_trace_df
        )
        commit_log.commit(
            {"trace": trace_df.withColumnRenamed("feature_id", "probe_id")}
        )
    return commit_log.table("trace")
