"""Distances from objects to class centers, and the fuzzy class membership derived from them."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsieve.functions.masks import array_sql
from boxsieve.functions.values import value_column
from boxsieve.operators.statistics import class_statistics
from boxsieve.skew import lookup_join
from boxsieve.sources.dataset import OBJECT_KEY, Dataset


def center_distances(data: Dataset, features: Collection[int]) -> DataFrame:
    """One row per object and class: object_id, label, center_label, dist2.

    ``dist2`` sums the squared differences from the class's means, unscaled. It skips the features
    where the object has no value or the class no mean.
    """
    features = sorted(features)
    means_sql = array_sql(
        f"max(center) FILTER (WHERE feature_id = {f})" for f in features
    )
    centers_df = (
        class_statistics(data.cells(features))
        .groupBy("label")
        .agg(F.expr(f"{means_sql} means"))
    )
    classes_df = data.classes.table.join(centers_df, "label", "left").selectExpr(
        "class_index", "label AS center_label", "means"
    )
    diffs = (f"({value_column(f)} - means[{i}])" for i, f in enumerate(features))
    dist2_sql = " + ".join(["0D", *(f"nvl({diff} * {diff}, 0D)" for diff in diffs)])
    pairs_df = data.wide(features).selectExpr(
        "*", f"explode({data.classes.ranks}) AS class_index"
    )
    n_values = len(data.classes) * (len(features) + 2)
    pairs_df = lookup_join(
        pairs_df, classes_df, ["class_index"], ["object_id"], max_values=n_values
    )
    return pairs_df.selectExpr(*OBJECT_KEY, "center_label", f"{dist2_sql} AS dist2")


def class_membership(data: Dataset, features: Collection[int]) -> DataFrame:
    """Each object's degree of membership in its own class: object_id, label, membership.

    Every class weighs the reciprocal of its distance, and the membership is the own class's share
    of the weight. If some classes are at distance zero, they share all of it equally.
    """
    return (
        center_distances(data, features)
        .groupBy(OBJECT_KEY)
        .agg(
            F.expr("count_if(dist2 = 0) AS n_touching"),
            F.expr("max(dist2) FILTER (WHERE center_label = label) AS own"),
            F.expr("sum(try_divide(1D, dist2)) AS weight"),
        )
        .selectExpr(
            *OBJECT_KEY,
            f"""CASE
                WHEN n_touching > 0 THEN if(own = 0, 1D / n_touching, 0D)
                WHEN weight = 0 THEN 1D / {max(len(data.classes), 1)}
                ELSE 1D / own / weight
            END AS membership""",
        )
    )
