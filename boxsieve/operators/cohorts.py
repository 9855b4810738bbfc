"""Per-class statistics of the loaded features, for one or more label columns of a dataset."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsieve.frames import arrow_bounded
from boxsieve.functions.blocks import Block, ClassRanges, merge_ranges
from boxsieve.functions.means import SUM_PARTS, split_parts_sql, sum_parts_sql
from boxsieve.functions.values import finite_or_null
from boxsieve.operators.statistics import class_statistics
from boxsieve.sources.dataset import Dataset


class Cohort(NamedTuple):
    """Per-feature statistics of the objects that have a non-null label in one column."""

    column: str
    labels: pa.Array
    n_objects: int
    ranges: dict[int, ClassRanges]
    n_values: dict[int, int]
    variance: dict[int, float]

    def block(
        self, batch: pa.RecordBatch | pa.Table, values: dict[int, np.ndarray]
    ) -> Block:
        """Build a block of this cohort's rows in ``batch``; ``values`` is keyed by feature id."""
        class_idx = (
            pc.index_in(batch[self.column], self.labels).fill_null(-1).to_numpy()
        )
        in_cohort = class_idx >= 0
        if not in_cohort.all():
            class_idx, values = class_idx[in_cohort], {
                f: column[in_cohort] for f, column in values.items()
            }
        return Block(class_idx, len(self.labels), values, self.ranges)


def summarise_cohorts(
    df: DataFrame, label_columns: Sequence[str], positions: dict[int, int]
) -> list[Cohort]:
    """Return one cohort per label column, for the features at ``positions`` in ``values``.

    A single aggregation groups by all label columns; each cohort rolls up those partial aggregates.
    """
    # Every object has exactly one row at position 0, even if its array is empty or null.
    summaries_df = (
        df.selectExpr(*label_columns, "posexplode_outer(values) AS (place, raw)")
        .selectExpr(
            *label_columns,
            "nvl(place, 0) AS place",
            f"{finite_or_null('double(raw)')} AS value",
        )
        .selectExpr("*", *split_parts_sql("value"))
        .groupBy(*label_columns, "place")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(value) AS n_values"),
            F.expr("min(value) AS lo"),
            F.expr("max(value) AS hi"),
            *map(F.expr, sum_parts_sql("value")),
            F.expr("var_pop(value) AS variance"),
        )
    )
    summaries = arrow_bounded(summaries_df, "pairs of class and loaded feature")
    return [_merge(summaries, column, positions) for column in label_columns]


def class_ranges(data: Dataset, features: Collection[int]) -> dict[int, ClassRanges]:
    """Return the ranges and centers of all ``data.classes`` without building a decision table."""
    features = sorted(features)
    stats_df = class_statistics(data.cells(features)).join(data.classes.lookup, "label")
    rows = arrow_bounded(stats_df, "pairs of class and loaded feature")
    stats = np.full(
        (len(features), len(ClassRanges._fields), len(data.classes)), np.nan
    )
    feature_idx = np.searchsorted(features, rows["feature_id"])
    class_idx = rows["class_index"].to_numpy()
    stats[feature_idx, :, class_idx] = np.column_stack(
        [rows[name] for name in ClassRanges._fields]
    )
    return {feature: ClassRanges(*ranges) for feature, ranges in zip(features, stats)}


def _merge(summaries: pa.Table, column: str, positions: dict[int, int]) -> Cohort:
    rows = summaries.filter(pc.is_valid(summaries[column]))
    labels = pc.unique(rows[column]).sort()
    class_idx = pc.index_in(rows[column], labels).to_numpy()
    position, n_rows, count, lo, hi, group_variance, *sum_parts = (
        rows[name].to_numpy()
        for name in ("place", "n_rows", "n_values", "lo", "hi", "variance", *SUM_PARTS)
    )
    n_positions = max(positions.values(), default=0) + 1
    by_class = merge_ranges(
        (n_positions, len(labels)), (position, class_idx), lo, hi, sum_parts, count
    )
    overall = merge_ranges(n_positions, position, lo, hi, sum_parts, count)
    n_values = np.bincount(position, count, n_positions)
    with np.errstate(invalid="ignore", over="ignore"):
        sum_squares = count * (
            group_variance + (sum(sum_parts) / count - overall.center[position]) ** 2
        )
        variance = (
            np.bincount(position, np.where(count > 0, sum_squares, 0.0), n_positions)
            / n_values
        )
    variance = np.where(overall.lo < overall.hi, variance, 0.0)
    return Cohort(
        column,
        labels,
        n_objects=int(n_rows[position == 0].sum()),
        ranges={
            f: ClassRanges(*(stat[pos] for stat in by_class))
            for f, pos in positions.items()
        },
        n_values={f: int(n_values[pos]) for f, pos in positions.items()},
        variance={f: float(variance[pos]) for f, pos in positions.items()},
    )
