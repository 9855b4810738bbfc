"""Convert a feature selection into one human-readable if-then rule per class."""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsieve.frames import arrow_bounded
from boxsieve.functions.blocks import to_feature_columns, split_into_blocks
from boxsieve.functions.masks import WORD_BITS
from boxsieve.operators.table import DecisionTable
from boxsieve.storage import create_paged_frame

_SCHEMA = "step int, feature_id bigint, lo double, hi double, n_covered bigint, confidence double"


def class_rules(table: DecisionTable, features: Collection[int]) -> DataFrame:
    """Build each class's rule from its ranges on ``features``, most selective condition first.

    A rule *covers* an object of any class if its non-missing values lie within all of the rule's
    ranges, so a rule always covers its whole class. Each step greedily adds the range that
    minimizes the covered count, breaking ties by lowest feature id, until no range reduces it.

    Returns label, step, feature_id, lo, hi, n_covered and confidence (the fraction of covered
    objects that have the label). Step 0 is the empty rule. A class with no values for a feature
    has a null range, which matches only missing values. Each step takes one scan for all classes.
    """
    features, classes = sorted(features), table.data.classes
    ranges = table.load(features).cohorts[0].ranges
    class_sizes = np.array(classes.sizes, np.int64)
    n_covered = np.full(len(classes), classes.n_objects)
    in_rule = np.zeros((len(features), len(classes)), bool)

    def build_row(class_idx: int, step: int, *condition: float | None) -> tuple:
        count = int(n_covered[class_idx])
        return (
            classes.labels[class_idx],
            step,
            *condition,
            count,
            classes.sizes[class_idx] / count,
        )

    rows = [
        build_row(class_idx, 0, None, None, None) for class_idx in range(len(classes))
    ]
    for step in range(1, len(features) + 1):
        counts = class_sizes + _count_false_positives(table, features, in_rule)
        improved = np.flatnonzero(counts.min(axis=0) < n_covered)
        n_covered = counts.min(axis=0)
        for class_idx, feature_idx in zip(improved, counts.argmin(axis=0)[improved]):
            in_rule[feature_idx, class_idx] = True
            lo, hi, _ = (
                float(stat[class_idx]) for stat in ranges[features[feature_idx]]
            )
            bounds = (None, None) if np.isnan(lo) else (lo, hi)
            rows.append(build_row(class_idx, step, features[feature_idx], *bounds))
        if (n_covered == class_sizes)[improved].all():
            break
    return create_paged_frame(
        table.data.spark, rows, f"label {classes.label_type}, {_SCHEMA}"
    )


def _count_false_positives(
    table: DecisionTable, features: list[int], in_rule: np.ndarray
) -> np.ndarray:
    """Count the objects of other classes that each rule would cover with one more condition.

    Both ``in_rule`` and the result have shape (n_features, n_classes).
    """
    cohort = table.cohorts[0]
    n_classes = in_rule.shape[1]
    packed_df, positions = table.rows.packed(features, {cohort.column: F.col("label")})
    padded = np.pad(~in_rule, [(0, 0), (0, -n_classes % WORD_BITS)])
    unconstrained = np.packbits(padded, axis=1, bitorder="little").view("<u8")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(in_rule.shape, np.int64)
        for batch in split_into_blocks(batches, 3 * len(features), n_classes):
            block = cohort.block(batch, to_feature_columns(batch["values"], positions))
            matches = np.stack([block.rivals([feature]).T for feature in features])
            covering = np.bitwise_and.reduce(matches | unconstrained[:, None])
            is_ambiguous = covering.any(axis=1)
            for total, words in zip(
                counts, matches[:, is_ambiguous] & covering[is_ambiguous]
            ):
                masks = np.ascontiguousarray(words, "<u8").view(np.uint8)
                bits = np.unpackbits(masks, axis=1, count=n_classes, bitorder="little")
                total += bits.sum(axis=0, dtype=np.int64)
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"slot": flat_indices, "n": counts.ravel()[flat_indices]})

    totals_df = (
        packed_df.mapInArrow(count_partition, "slot long, n long")
        .groupBy("slot")
        .sum("n")
    )
    flat_indices, sums = map(
        np.array, arrow_bounded(totals_df, "pairs of class and feature").columns
    )
    counts = np.zeros(in_rule.shape, np.int64)
    counts.flat[flat_indices] = sums
    return counts
