"""The format-independent interface that operators use to access a labelled dataset."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from boxsieve.frames import (
    broadcast_if_small,
    collect_bounded,
    get_column_type,
    run_concurrently,
    create_local_df,
)
from boxsieve.functions.masks import MaskLayout, array_sql
from boxsieve.functions.values import value_column
from boxsieve.storage import ScratchDir, fingerprint

OBJECT_KEY = ["object_id", "label"]
#: Maximum number of (class, feature) pairs with statistics in one batch of features.
MAX_LOAD_RANGES = 500_000


class Classes:
    """The distinct labels in ascending order. A label's index is its bit position in a mask."""

    def __init__(self, objects: DataFrame):
        label_counts = sorted(
            collect_bounded(objects.groupBy("label").count(), "classes")
        )
        self.labels = [label for label, _ in label_counts]
        self.sizes = [size for _, size in label_counts]
        self.n_objects = sum(self.sizes)
        self.layout = MaskLayout(len(label_counts))
        self.label_type = get_column_type(objects, "label")
        self._spark = objects.sparkSession

    def __len__(self) -> int:
        return len(self.labels)

    @cached_property
    def table(self) -> DataFrame:
        """The classes as a DataFrame of (label, class_index, n_objects)."""
        return create_local_df(
            self._spark,
            zip(self.labels, range(len(self)), self.sizes),
            f"label {self.label_type}, class_index int, n_objects bigint",
        )

    @property
    def lookup(self) -> DataFrame:
        """:attr:`table`, with a broadcast hint if it is small enough."""
        return broadcast_if_small(self.table, 3 * len(self))

    @property
    def ranks(self) -> str:
        """SQL expression for the array of all class indices."""
        return f"slice(sequence(0, {len(self)}), 1, {len(self)})"

    def share(self, count_sql: str) -> str:
        """Return SQL for ``count_sql`` as a fraction of all objects, or 0 if there are none."""
        return f"{count_sql} / {max(self.n_objects, 1)}D"


class Dataset(ABC):
    """Labelled objects and their numeric features, which are identified by integer ids.

    Null, NaN and infinite values are treated as missing. A missing value matches every class.
    """

    #: Whether the result of :meth:`wide` should be materialized before repeated scans.
    wide_is_costly = True
    #: Maximum number of features per batch.
    max_load = 256

    def __init__(self, objects: DataFrame):
        #: One row per object: (object_id, label), both non-null.
        self.objects = objects

    @property
    def spark(self) -> SparkSession:
        return self.objects.sparkSession

    @cached_property
    def classes(self) -> Classes:
        return Classes(self.objects)

    @cached_property
    def features_per_load(self) -> int:
        """Number of features per batch, which decreases as the number of classes grows."""
        return max(1, min(self.max_load, MAX_LOAD_RANGES // max(len(self.classes), 1)))

    def inspected(self) -> Dataset:
        """Prefetch classes and feature ids concurrently instead of loading each on first use."""
        run_concurrently(self.spark, lambda: self.classes, lambda: self.feature_ids)
        return self

    def cleaned(self, scratch: ScratchDir) -> Dataset:
        """Return the same data in a form that is cheap to read in feature batches."""
        return self

    def of_objects(self, objects: DataFrame) -> Dataset:
        """Filter the dataset to the given objects."""
        return _FilteredDataset(self, objects)

    def fingerprint(self) -> str:
        """Return a digest that changes whenever the data may have changed."""
        return fingerprint(self.objects, self.cells())

    @property
    @abstractmethod
    def feature_ids(self) -> list[int]:
        """The feature ids in ascending order. May include features with no values."""

    @abstractmethod
    def wide(self, features: Collection[int]) -> DataFrame:
        """One row per object: object_id, label, and a ``value_column`` for each feature."""

    def cells(self, features: Collection[int] | None = None) -> DataFrame:
        """One row per value of ``features`` (default: all): object_id, feature_id, value, label."""
        features = self.feature_ids if features is None else features
        long_df = unpivot(self.wide(features), features).filter("value IS NOT NULL")
        return long_df.select("object_id", "feature_id", "value", "label")

    def cleaning_report(self, n_values: int) -> dict[str, int]:
        """Return counts of any records dropped by cleaning, given the number of remaining values."""
        return {}


class _FilteredDataset(Dataset):
    """A view that filters objects with a semi join, for datasets with no cheaper way to filter."""

    def __init__(self, parent: Dataset, objects: DataFrame):
        super().__init__(objects)
        self._whole = parent

    @property
    def feature_ids(self) -> list[int]:
        return self._whole.feature_ids

    def wide(self, features: Collection[int]) -> DataFrame:
        return self._narrow(self._whole.wide(features))

    def cells(self, features: Collection[int] | None = None) -> DataFrame:
        return self._narrow(self._whole.cells(features))

    def _narrow(self, df: DataFrame) -> DataFrame:
        return df.join(self.objects, OBJECT_KEY, "left_semi").select(df.columns)


def unpivot(wide_df: DataFrame, features: Collection[int]) -> DataFrame:
    """Unpivot the columns of ``features`` into (feature_id, value) rows, keeping nulls."""
    features = sorted(features)
    value_cols = [value_column(feature) for feature in features]
    values_sql = f"cast({array_sql(value_cols)} AS ARRAY<DOUBLE>)"
    ids_sql = f"cast({array_sql(map(str, features))} AS ARRAY<BIGINT>)"
    exploded_df = wide_df.selectExpr("*", f"posexplode({values_sql}) AS (place, value)")
    return exploded_df.selectExpr("*", f"{ids_sql}[place] AS feature_id").drop(
        "place", *value_cols
    )
