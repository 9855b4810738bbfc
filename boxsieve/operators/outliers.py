"""Outliers at the bounds of class ranges, where one value can erase a feature's relevance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsieve.operators.statistics import class_intervals
from boxsieve.skew import lookup_join
from boxsieve.sources.dataset import Dataset
from boxsieve.storage import materialize

_RANGE_KEY = ["feature_id", "label"]


def range_outliers(data: Dataset) -> DataFrame:
    """Describe both bounds of every class range, and the effect of tightening each by one value.

    Returns feature_id, label, side ('low' or 'high'), edge, n_at_edge, object_id (the smallest at
    the edge), next_value (the class's next distinct value, if any) and n_freed: the number of
    objects of other classes from the edge up to, but not including, that value.

    Each of the three steps scans the values in place, and shuffles only a few rows per range.
    """
    cells = data.cells()
    n_ranges = len(data.feature_ids) * len(data.classes)

    def bound_sql(side: str, bound_col: str, next_value_agg: str) -> str:
        return f"""struct(
            '{side}' AS side,
            max({bound_col}) AS edge,
            count_if(value = {bound_col}) AS n_at_edge,
            min(object_id) FILTER (WHERE value = {bound_col}) AS object_id,
            {next_value_agg}(value) FILTER (WHERE value <> {bound_col}) AS next_value)"""

    bounds_df = materialize(
        lookup_join(
            cells,
            class_intervals(cells),
            _RANGE_KEY,
            ["object_id"],
            max_values=4 * n_ranges,
        )
        .groupBy(_RANGE_KEY)
        .agg(
            F.expr(
                f"array({bound_sql('low', 'lo', 'min')}, {bound_sql('high', 'hi', 'max')}) AS ends"
            )
        )
        .selectExpr(*_RANGE_KEY, "inline(ends)")
    )
    gaps_df = bounds_df.drop("object_id", "n_at_edge")
    values_df = cells.withColumnRenamed("label", "own_label")
    gap_counts_df = (
        lookup_join(
            values_df, gaps_df, ["feature_id"], ["object_id"], max_values=10 * n_ranges
        )
        .filter(
            "value >= edge AND value < next_value OR value <= edge AND value > next_value"
        )
        .filter("own_label <> label")
        .groupBy(*_RANGE_KEY, "side")
        .agg(F.expr("count(*) AS n_freed"))
    )
    return bounds_df.join(gap_counts_df, [*_RANGE_KEY, "side"], "left").fillna(
        0, ["n_freed"]
    )
