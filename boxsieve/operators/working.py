"""The persisted per-object table of values, and optionally masks, for a subset of the features.

Its columns are object_id, label, ``f<id>`` for each feature and, with masks, ``f<id>_mask``.
Adding features is a single join on the object key, and dropping them is a projection.
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsieve.functions.masks import MaskLayout, array_sql
from boxsieve.functions.values import value_column
from boxsieve.operators.masks import hypercuboid_masks
from boxsieve.sources.dataset import OBJECT_KEY, Dataset
from boxsieve.storage import CommitLog


def mask_column(feature_id: int) -> str:
    return f"{value_column(feature_id)}_mask"


def get_loaded_features(working_df: DataFrame) -> list[int]:
    """Return the ids of the features in a working table, in ascending order."""
    value_columns = (
        name for name in working_df.columns if re.fullmatch("f_?[0-9]+", name)
    )
    return sorted(int(name[1:].replace("_", "-")) for name in value_columns)


def append_features(
    working_df: DataFrame, data: Dataset, features: Collection[int]
) -> DataFrame:
    """Left-join the values and masks of any ``features`` that are not yet in the table.

    All objects are kept; those without a value get nulls. Use ``data.objects`` as the initial table.
    """
    new_features = sorted(set(features).difference(get_loaded_features(working_df)))
    if not new_features:
        return working_df
    agg_exprs = []
    for feature in new_features:
        filter_sql = f"FILTER (WHERE feature_id = {feature})"
        mask_sql = array_sql(
            f"max(mask[{word}]) {filter_sql}" for word in data.classes.layout.words
        )
        agg_exprs.append(f"max(value) {filter_sql} AS {value_column(feature)}")
        agg_exprs.append(
            f"nvl2(max(value) {filter_sql}, {mask_sql}, NULL) AS {mask_column(feature)}"
        )
    pivoted_df = (
        hypercuboid_masks(data, new_features)
        .groupBy(OBJECT_KEY)
        .agg(*map(F.expr, agg_exprs))
    )
    return working_df.join(pivoted_df, OBJECT_KEY, "left")


def drop_features(working_df: DataFrame, features: Collection[int]) -> DataFrame:
    """Drop the value and mask columns of ``features``, ignoring any that are not in the table."""
    return working_df.drop(*map(value_column, features), *map(mask_column, features))


def describe_objects(working_df: DataFrame, layout: MaskLayout) -> DataFrame:
    """Return object_id, label and, as text, the feature_ids it has a value for and its mask."""
    loaded_features = get_loaded_features(working_df)
    non_null_ids_sql = array_sql(
        f"nvl2({value_column(feature)}, '{feature}', NULL)"
        for feature in loaded_features
    )
    return working_df.selectExpr(
        *OBJECT_KEY,
        f"concat_ws(',', {non_null_ids_sql}) AS feature_ids",
        f"{layout.text(layout.intersection(*map(mask_column, loaded_features)))} AS mask",
    )


class WorkingTable:
    """A working table with masks, persisted in a directory. Each change is a single commit."""

    def __init__(self, data: Dataset, path: str):
        self._data = data
        self._ledger = CommitLog(data.spark, path)

    def read(self) -> DataFrame:
        """Return the saved table, or just the objects if nothing has been committed yet."""
        return (
            self._ledger.table("working") if self._ledger.last() else self._data.objects
        )

    def append(self, features: Collection[int]) -> None:
        saved_df = self.read()
        if not self._ledger.last() or not set(features).issubset(
            get_loaded_features(saved_df)
        ):
            self._ledger.commit(
                {"working": append_features(saved_df, self._data, features)}
            )

    def drop(self, features: Collection[int]) -> None:
        saved_df = self.read()
        if not set(features).isdisjoint(get_loaded_features(saved_df)):
            self._ledger.commit({"working": drop_features(saved_df, features)})

    def describe(self) -> DataFrame:
        """Apply :func:`describe_objects` to the saved table."""
        return describe_objects(self.read(), self._data.classes.layout)
