"""Long-format feature values (one row per object and feature) with a separate label table."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsieve.frames import (
    KeyStats,
    collect_bounded,
    run_concurrently,
    fits_one_task,
    repartition_by_row_count,
    estimate_key_stats,
)
from boxsieve.functions.values import is_in_ids, is_finite, value_column
from boxsieve.sources.dataset import OBJECT_KEY, Dataset
from boxsieve.storage import ScratchDir, fingerprint

CELL_SCHEMA = "object_id bigint, feature_id bigint, value double, label int, arrived_at timestamp_ntz"
_AGREED_VALUE_SQL = "if(min(value) = max(value), min(value), NULL) AS value"


def get_labelled_objects(labels: DataFrame) -> DataFrame:
    """Return one row per object id that has exactly one distinct non-null label."""
    return (
        labels.filter("object_id IS NOT NULL AND label IS NOT NULL")
        .groupBy("object_id")
        .agg(F.expr("min(label) AS label"), F.expr("max(label) AS last_label"))
        .filter("label = last_label")
        .drop("last_label")
    )


class LongDataset(Dataset):
    """Objects with rows of (object_id, feature_id, value, label), which may be dirty.

    An object's value for a feature is the only distinct finite one among the rows that carry its
    id and its label. If there are several, or none, the value is missing.
    """

    def __init__(self, objects: DataFrame, rows: DataFrame):
        """``objects`` must have unique ids, as guaranteed by :func:`get_labelled_objects`."""
        super().__init__(objects)
        self.rows = rows

    @cached_property
    def rows_per_feature(self) -> dict[int | None, int]:
        """Row count per feature, including invalid rows."""
        return dict(
            collect_bounded(self.rows.groupBy("feature_id").count(), "features")
        )

    @cached_property
    def feature_ids(self) -> list[int]:
        # Callers that list the features read them next, so check for skew concurrently.
        run_concurrently(self.spark, lambda: self.rows_per_feature, lambda: self.census)
        return sorted(
            feature for feature in self.rows_per_feature if feature is not None
        )

    @cached_property
    def census(self) -> KeyStats:
        """Estimated row count and hot keys for ``object_id``."""
        return estimate_key_stats(self.rows, "object_id")

    @property
    def has_hot_object(self) -> bool:
        """Whether any object id is a hot key, with enough rows to overload a single task."""
        return bool(self.census.hot_keys)

    def cleaned(self, scratch: ScratchDir) -> ValidatedDataset:
        """Clean and materialize all rows, sorted by feature so reads can skip other features."""
        cells = scratch.write(self.cells().sortWithinPartitions("feature_id"))

        def read_cells(features: Collection[int] | None) -> DataFrame:
            if features is None:
                return cells
            filtered_df = cells.filter(is_in_ids("feature_id", features))
            return repartition_by_row_count(
                filtered_df, self._n_rows(features), *OBJECT_KEY
            )

        return ValidatedDataset(self.objects, self.feature_ids, read_cells)

    def fingerprint(self) -> str:
        return fingerprint(self.objects, self.rows)

    def of_objects(self, objects: DataFrame) -> LongDataset:
        """Filter the dataset to the given objects."""
        rows = self.rows
        if not self.has_hot_object:
            rows = rows.join(objects, "object_id", "left_semi")
        return LongDataset(objects, rows)

    def cells(self, features: Collection[int] | None = None) -> DataFrame:
        return self.counted_cells(features).select(
            "object_id", "feature_id", "value", "label"
        )

    def counted_cells(self, features: Collection[int] | None = None) -> DataFrame:
        """Like :meth:`cells`, plus ``n_rows``: the number of source rows with that value."""
        by_cell = self._by_object(features).groupBy(*OBJECT_KEY, "feature_id")
        deduped_df = by_cell.agg(
            F.expr(_AGREED_VALUE_SQL), F.expr("sum(n_rows) AS n_rows")
        )
        # Labels compress so well that Spark would auto-broadcast millions of objects. Force a
        # sort-merge join instead; a broadcast hint on the objects, as on a sample, still applies.
        return (
            deduped_df.filter("value IS NOT NULL")
            .hint("merge")
            .join(self.objects, OBJECT_KEY)
        )

    def wide(self, features: Collection[int]) -> DataFrame:
        return pivot_onto(self.objects, self._by_object(features), features)

    def cleaning_report(self, n_values: int) -> dict[str, int]:
        n_rows = sum(self.rows_per_feature.values())
        return {
            "n_rows": n_rows,
            "n_values": n_values,
            "n_repeated_or_left_out": n_rows - n_values,
        }

    def _by_object(self, features: Collection[int] | None) -> DataFrame:
        """Filter out invalid rows and repartition the rest by their own (object_id, label).

        This shuffle is usually reused for deduplication, the label join and any downstream grouping
        by object. Hot keys are pre-aggregated to one row per feature, which costs a second scan
        unless the input is small enough to pre-aggregate in full.
        """
        rows = self.rows.selectExpr(
            *OBJECT_KEY, "bigint(feature_id) AS feature_id", "double(value) AS value"
        ).filter(
            f"object_id IS NOT NULL AND label IS NOT NULL AND {is_finite('value')} AND "
            + (
                "feature_id IS NOT NULL"
                if features is None
                else is_in_ids("feature_id", features)
            )
        )
        n_rows = self._n_rows(features)
        if not self.has_hot_object:
            return repartition_by_row_count(rows, n_rows, *OBJECT_KEY).withColumn(
                "n_rows", F.lit(1)
            )
        should_preagg = F.col("object_id").isin(self.census.hot_keys) | F.lit(
            fits_one_task(n_rows)
        )
        by_cell = rows.filter(should_preagg).groupBy(*OBJECT_KEY, "feature_id")
        preagg_df = by_cell.agg(F.expr(_AGREED_VALUE_SQL), F.expr("count(*) AS n_rows"))
        remaining_df = rows.filter(~should_preagg).withColumn("n_rows", F.lit(1))
        return repartition_by_row_count(
            preagg_df.unionByName(remaining_df), n_rows, *OBJECT_KEY
        )

    def _n_rows(self, features: Collection[int] | None) -> int:
        """Estimate an upper bound on the rows of ``features``, without a new per-feature count."""
        if features is None or "rows_per_feature" not in vars(self):
            return self.census.n_rows
        return sum(self.rows_per_feature.get(feature, 0) for feature in features)


class ValidatedDataset(Dataset):
    """A dataset backed by long-format rows that were cleaned before being stored."""

    def __init__(
        self,
        objects: DataFrame,
        feature_ids: Collection[int],
        read_cells: Callable[[Collection[int] | None], DataFrame],
    ):
        """``read_cells`` loads the given features partitioned by object, or all rows for None."""
        super().__init__(objects)
        self._feature_ids = sorted(feature_ids)
        self._read = read_cells

    @property
    def feature_ids(self) -> list[int]:
        return self._feature_ids

    def cells(self, features: Collection[int] | None = None) -> DataFrame:
        return self._read(features).select("object_id", "feature_id", "value", "label")

    def wide(self, features: Collection[int]) -> DataFrame:
        return pivot_onto(self.objects, self.cells(features), features)


def pivot_onto(
    objects: DataFrame,
    cells: DataFrame,
    features: Collection[int],
    agreed: str = _AGREED_VALUE_SQL,
) -> DataFrame:
    """Pivot ``cells`` to one column per feature and left-join the result to ``objects``.

    ``agreed`` is the SQL aggregate applied in the pivot. ``cells`` should already be partitioned by
    object; otherwise each cell is shuffled as a mostly null wide row.
    """
    if not features:
        return objects
    columns = {feature: value_column(feature) for feature in sorted(features)}
    by_feature = cells.groupBy(OBJECT_KEY).pivot("feature_id", list(columns))
    pivoted_df = by_feature.agg(F.expr(agreed))
    return objects.join(
        pivoted_df.toDF(*OBJECT_KEY, *columns.values()), OBJECT_KEY, "left"
    )
