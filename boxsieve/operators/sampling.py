"""Deterministic object sampling and sample-based estimates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsieve.frames import broadcast_if_small, run_concurrently, create_local_df
from boxsieve.operators.cohorts import class_ranges
from boxsieve.operators.dependency import Subsets
from boxsieve.operators.information import score_sets
from boxsieve.operators.masks import add_class_masks
from boxsieve.operators.statistics import class_intervals
from boxsieve.operators.table import DecisionTable, batch_by_features
from boxsieve.sources.dataset import OBJECT_KEY, Dataset
from boxsieve.storage import materialize

# A proportion estimated from this many objects has a standard error of at most 0.005.
SAMPLE_OBJECTS = 10_000
# Approximate number of objects that one task ranks at a time during stratified sampling.
BUCKET_OBJECTS = 100_000


def uniform_sample(objects: DataFrame, size: int, n_objects: int) -> DataFrame:
    """Sample the ``size`` objects with the lowest id hashes, for use as the small side of a join.

    Only hashes below a conservative threshold are ranked, so a single task receives just a few
    times ``size`` rows, regardless of the number of partitions.
    """
    unit_hash = f"xxhash64(object_id) / {2.0**64!r}D + 0.5"
    candidates_df = objects.filter(
        f"{unit_hash} <= {(2 * size + 1000) / max(n_objects, 1)!r}D"
    )
    return broadcast_if_small(
        candidates_df.orderBy(F.expr(unit_hash), "object_id").limit(size), 2 * size
    )


def stratified_sample(data: Dataset, one_in: int) -> DataFrame:
    """Sample ``1 / one_in`` of each class, rounded up, taking the ids with the lowest MD5 hashes.

    No task sorts a whole class. Objects are bucketed by hash prefix, and an object's rank is the
    total size of the preceding buckets plus its rank within its own bucket.
    """
    n_digits = max(2, len(f"{data.classes.n_objects // BUCKET_OBJECTS:x}"))
    hashed_df = data.objects.selectExpr(
        "*", "md5(string(object_id)) AS draw", f"left(draw, {n_digits}) AS bucket"
    )
    buckets_df = (
        hashed_df.groupBy("label", "bucket")
        .count()
        .selectExpr(
            "label",
            "bucket",
            "sum(count) OVER (PARTITION BY label ORDER BY bucket) - count AS n_earlier",
            f"(sum(count) OVER (PARTITION BY label) + {one_in - 1}) div {one_in} AS quota",
        )
        .filter("n_earlier < quota")
    )
    rank_in_bucket = (
        "row_number() OVER (PARTITION BY label, bucket ORDER BY draw, object_id)"
    )
    buckets_df = broadcast_if_small(buckets_df, 4 * len(data.classes) * 16**n_digits)
    return (
        hashed_df.join(buckets_df, ["label", "bucket"])
        .selectExpr("*", f"{rank_in_bucket} AS place")
        .filter("n_earlier + place <= quota")
        .select(OBJECT_KEY)
    )


def estimate_relevance(data: Dataset, size: int = SAMPLE_OBJECTS) -> DataFrame:
    """Estimate relevance from a sample, using full-dataset ranges: feature_id, estimate, n_sampled.

    Ranges computed from the sample would be too narrow, and would overstate every relevance. All
    values go through one aggregate, and only the sampled ones are cleaned again and given masks.
    """
    classes = data.classes
    n_sampled = min(size, classes.n_objects)
    sample = data.of_objects(uniform_sample(data.objects, size, classes.n_objects))
    intervals = class_intervals(data.cells())
    intervals, sample_cells = run_concurrently(
        data.spark,
        partial(materialize, intervals),
        partial(materialize, sample.cells()),
    )
    masks_df = add_class_masks(sample_cells, intervals, classes, len(data.feature_ids))
    estimate = (
        "1D" if len(classes) == 1 else f"count_if(n_classes = 1) / {max(n_sampled, 1)}D"
    )
    # Union with the ranges to include features for which no sampled object has a value.
    return (
        masks_df.select("feature_id", "n_classes")
        .unionByName(intervals, allowMissingColumns=True)
        .groupBy("feature_id")
        .agg(F.expr(f"{estimate} AS estimate"), F.expr(f"{n_sampled}L AS n_sampled"))
    )


def estimate_information(
    data: Dataset, subsets: Subsets, size: int = SAMPLE_OBJECTS
) -> DataFrame:
    """Estimate each subset's scores from a sample, using full-dataset ranges and centers.

    Returns subset_name, dependency_estimate, information_estimate and n_sampled. All values go
    through one aggregate, and only the sample is pivoted and materialized.
    """
    n_sampled = min(size, data.classes.n_objects)
    sample = data.of_objects(uniform_sample(data.objects, size, data.classes.n_objects))
    rows = []
    for names, features in batch_by_features(
        subsets, subsets.get, data.features_per_load
    ):
        with DecisionTable(sample, features_per_load=len(features) + 1) as table:
            jobs = partial(class_ranges, data, features), partial(table.load, features)
            table.measure_against(
                data.classes.labels, run_concurrently(data.spark, *jobs)[0]
            )
            for name, score in zip(
                names, score_sets(table, [subsets[name] for name in names])
            ):
                rows.append((name, score.dependency, score.information, n_sampled))
    estimates_ddl = "dependency_estimate double, information_estimate double"
    return create_local_df(
        data.spark, rows, f"subset_name string, {estimates_ddl}, n_sampled bigint"
    )
