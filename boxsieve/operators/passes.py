"""Evaluate many feature sets for several cohorts in a single scan of the objects.

Objects are not shuffled. Each task emits one partial sum per query, and an aggregate adds them up,
so the shuffle does not grow with the number of objects and no class can be a hot key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boxsieve.frames import arrow_bounded
from boxsieve.functions.blocks import Block, to_feature_columns, split_into_blocks
from boxsieve.operators.cohorts import Cohort
from boxsieve.operators.rehearsal import MeasureQuery, Tie

EXAMPLES_PER_TIE = 16

# A partial sum's slot is its query index. An example has a negative slot, which it shares with
# other tasks' examples for the same tie, so the aggregate keeps only a bounded number of them.
_PASS_RESULT_SCHEMA = pa.schema(
    {
        "cohort": pa.int32(),
        "slot": pa.int32(),
        "part": pa.float64(),
        "example": pa.list_(pa.float64()),
    }
)


class PassRequest(NamedTuple):
    """The queries and ties that a pass should evaluate for one cohort."""

    cohort: Cohort
    questions: list[MeasureQuery]
    ties: list[Tie]

    @property
    def features(self) -> set[int]:
        query_features = (query.features for query in self.questions)
        return set().union(
            *query_features, *(left | right for left, right in self.ties)
        )


class PassResult(NamedTuple):
    answers: dict[MeasureQuery, float]
    #: A few objects that are positive on only one set of some tie; None if there are none.
    tie_breakers: Block | None


def run_pass(
    packed_df: DataFrame,
    feature_positions: dict[int, int],
    requests: Mapping[int, PassRequest],
) -> dict[int, PassResult]:
    """Evaluate ``requests``, keyed by cohort id, over the output of ``WideDataset.packed``."""
    schema = from_arrow_schema(_PASS_RESULT_SCHEMA)
    aggregated_df = (
        packed_df.mapInArrow(
            lambda batches: _evaluate_partition(batches, feature_positions, requests),
            schema,
        )
        .groupBy("cohort", "slot")
        .agg(F.expr("sum(part) AS total"), F.expr("first(example) AS example"))
    )
    totals = defaultdict(float)
    examples = defaultdict(list)
    for row in arrow_bounded(aggregated_df, "feature sets to measure").to_pylist():
        if row["example"] is None:
            totals[row["cohort"], row["slot"]] = row["total"]
        else:
            examples[row["cohort"]].append(row["example"])
    return {
        cohort_id: PassResult(
            {query: totals[cohort_id, slot] for slot, query in enumerate(queries)},
            (
                _examples_to_block(examples[cohort_id], feature_positions, cohort)
                if examples[cohort_id]
                else None
            ),
        )
        for cohort_id, (cohort, queries, _) in requests.items()
    }


def _evaluate_partition(
    batches: Iterator[pa.RecordBatch],
    feature_positions: dict[int, int],
    requests: Mapping[int, PassRequest],
) -> Iterator[pa.RecordBatch]:
    sums = {
        cohort_id: np.zeros(len(request.questions))
        for cohort_id, request in requests.items()
    }
    examples = defaultdict(list)
    n_classes = max(len(request.cohort.labels) for request in requests.values())
    for rows in split_into_blocks(batches, len(feature_positions), n_classes):
        values = to_feature_columns(rows["values"], feature_positions)
        for cohort_id, (cohort, queries, ties) in requests.items():
            block = cohort.block(rows, values)
            if not block.n_objects:
                continue
            sums[cohort_id] += [query.put_to(block) for query in queries]
            for tie_idx, (left, right) in enumerate(ties):
                mismatch_idx = np.flatnonzero(
                    block.ambiguous(left) != block.ambiguous(right)
                )
                tie_examples = examples[cohort_id, tie_idx]
                tie_examples += map(
                    block.row, mismatch_idx[: EXAMPLES_PER_TIE - len(tie_examples)]
                )

    records = []
    for cohort_id, partials in sums.items():
        records += (
            {"cohort": cohort_id, "slot": i, "part": part}
            for i, part in enumerate(partials)
        )
    for (cohort_id, tie_idx), tie_examples in examples.items():
        for offset, example in enumerate(
            tie_examples, start=TaskContext.get().partitionId()
        ):
            slot = -1 - tie_idx * EXAMPLES_PER_TIE - offset % EXAMPLES_PER_TIE
            records.append({"cohort": cohort_id, "slot": slot, "example": example})
    yield pa.RecordBatch.from_pylist(records, _PASS_RESULT_SCHEMA)


def _examples_to_block(
    examples: list[list[float]], features: Iterable[int], cohort: Cohort
) -> Block:
    """Build a block from ``Block.row`` outputs, treating features not read as missing."""
    class_indices, *columns = np.array(examples).T
    values = defaultdict(
        lambda: np.full(len(class_indices), np.nan), zip(features, columns)
    )
    return Block(class_indices.astype(int), len(cohort.labels), values, cohort.ranges)
