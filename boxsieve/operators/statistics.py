"""Counts, ranges and centers per feature and class.

``cells`` is always a DataFrame of validated values: object_id, feature_id, value, label. Every
operator here uses partial aggregation, so a class or feature of any size shuffles only a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsieve.functions.means import mean_sql, split_parts_sql, sum_parts_sql
from boxsieve.functions.values import finite_or_null
from boxsieve.sources.dataset import Dataset

# 2 ** 14 HyperLogLog registers give the distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14


def class_index(data: Dataset) -> DataFrame:
    """Index the labels from 0 in ascending order: label, class_index, n_objects."""
    return data.classes.table


def dataset_shape(data: Dataset) -> DataFrame:
    """Return one row: n_objects, n_features (with any value), n_classes and n_values."""
    class_counts_df = (
        data.objects.groupBy("label").count().selectExpr("count AS n_objects")
    )
    feature_counts_df = (
        data.cells().groupBy("feature_id").count().selectExpr("count AS n_values")
    )
    return class_counts_df.unionByName(
        feature_counts_df, allowMissingColumns=True
    ).selectExpr(
        "nvl(sum(n_objects), 0) AS n_objects",
        "count(n_values) AS n_features",
        "count(n_objects) AS n_classes",
        "nvl(sum(n_values), 0) AS n_values",
    )


def class_statistics(cells: DataFrame) -> DataFrame:
    """Return feature_id, label, n_values, lo, hi and center (the mean)."""
    agg_exprs = [
        "count(*) AS n_values",
        "min(value) AS lo",
        "max(value) AS hi",
        *sum_parts_sql("value"),
    ]
    return (
        cells.selectExpr("*", *split_parts_sql("value"))
        .groupBy("feature_id", "label")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "*", *mean_sql("n_values"), "least(greatest(mean, lo), hi) AS center"
        )
        .select("feature_id", "label", "n_values", "lo", "hi", "center")
    )


def class_intervals(cells: DataFrame) -> DataFrame:
    """Return each class's closed range on each feature: feature_id, label, lo, hi."""
    bounds = F.expr("min(value) AS lo"), F.expr("max(value) AS hi")
    return cells.groupBy("feature_id", "label").agg(*bounds)


def class_centers(cells: DataFrame) -> DataFrame:
    """Return each class's mean on each feature: feature_id, label, n_values, center."""
    return class_statistics(cells).select("feature_id", "label", "n_values", "center")


def trimmed_intervals(
    cells: DataFrame, tail: float = 0.01, accuracy: int = 2000
) -> DataFrame:
    """Return the exact class ranges alongside ranges trimmed by the fraction ``tail`` at each end.

    The trimmed bounds are approximate percentiles, with a rank error of at most ``1 / accuracy``
    of the class size.
    """
    return (
        cells.groupBy("feature_id", "label")
        .agg(
            F.expr("count(*) AS n_values"),
            F.expr("min(value) AS lo"),
            F.expr("max(value) AS hi"),
            F.percentile_approx("value", [tail, 1 - tail], accuracy).alias("ends"),
        )
        .selectExpr("* EXCEPT (ends)", "ends[0] AS trimmed_lo", "ends[1] AS trimmed_hi")
    )


def feature_profile(raw_df: DataFrame) -> DataFrame:
    """Profile raw rows in one scan: feature_id, n_rows, lo, hi, approx_objects, approx_values."""

    def approx_distinct_sql(column: str) -> str:
        hashed = f"if({column} IS NULL, NULL, xxhash64({column}))"
        return f"hll_sketch_estimate(hll_sketch_agg({hashed}, {SKETCH_PRECISION}))"

    return (
        raw_df.filter("feature_id IS NOT NULL")
        .selectExpr("feature_id", "object_id", f"{finite_or_null('value')} AS value")
        .groupBy("feature_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("min(value) AS lo"),
            F.expr("max(value) AS hi"),
            F.expr(f"{approx_distinct_sql('object_id')} AS approx_objects"),
            F.expr(f"{approx_distinct_sql('value')} AS approx_values"),
        )
    )
