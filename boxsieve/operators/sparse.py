"""Relevance of sparse features, computed without materializing their implicit zeros."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsieve.frames import run_concurrently
from boxsieve.operators.masks import add_class_masks
from boxsieve.operators.statistics import class_statistics
from boxsieve.sources.sparse import SparseDataset


def sparse_feature_relevance(data: SparseDataset) -> DataFrame:
    """Score every feature with a stored entry: feature_id, n_nonzero, n_positive, relevance.

    Masks are computed individually for nonzero values. The zeros of a feature all match the same
    classes, so either all of them are in the positive region or none are.
    """
    entries = data.entries()
    feature_ids_df = entries.select("feature_id").distinct()
    classes, n_features = run_concurrently(
        data.spark, lambda: data.classes, feature_ids_df.count
    )
    intervals = (
        class_statistics(entries)
        .join(classes.lookup, "label")
        .selectExpr(
            "feature_id",
            "label",
            "if(n_values < n_objects, least(lo, 0D), lo) AS lo",
            "if(n_values < n_objects, greatest(hi, 0D), hi) AS hi",
        )
    )
    # A class with no entries for the feature has the range [0, 0], which contains only zero.
    zero_flags_df = intervals.groupBy("feature_id").agg(
        F.expr(f"{len(classes)} - count_if(lo > 0 OR hi < 0) = 1 AS zero_is_positive")
    )
    nonzero_counts_df = (
        add_class_masks(entries.filter("value <> 0"), intervals, classes, n_features)
        .groupBy("feature_id")
        .agg(
            F.expr("count(*) AS n_nonzero"),
            F.expr("count_if(n_classes = 1) AS n_decisive"),
        )
    )
    return (
        zero_flags_df.join(nonzero_counts_df, "feature_id", "left")
        .fillna(0, ["n_nonzero", "n_decisive"])
        .selectExpr(
            "feature_id",
            "n_nonzero",
            f"n_decisive + if(zero_is_positive, {classes.n_objects}L - n_nonzero, 0) AS n_positive",
            f"{classes.share('n_positive')} AS relevance",
        )
    )
