"""Feature interactions: cumulative dependency, pairwise dependency and class confusion."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsieve.frames import create_local_df, union_all
from boxsieve.functions.blocks import to_feature_columns, split_into_blocks
from boxsieve.functions.masks import WORD_BITS
from boxsieve.operators.table import DecisionTable
from boxsieve.sources.dataset import OBJECT_KEY, Dataset
from boxsieve.storage import ScratchDir, materialize


def dependency_curve(data: Dataset) -> DataFrame:
    """Compute the cumulative dependency after each feature arrives, assuming all are selected.

    This is an upper bound for any online selection. Returns feature_id, n_positive, n_new and
    dependency.

    Each object's rival classes (the other classes it matches) are filtered once per feature, and
    objects are counted by the feature that eliminates their last rival. Only objects that are still
    ambiguous are carried over to the next batch of features.
    """
    rows, n_positive, ambiguous_df = [], 0, None
    with DecisionTable(data) as table, ScratchDir(data.spark) as scratch:
        for features in table.features_with_values():
            rivals_df = scratch.write(
                _eliminate_rival_classes(table, features, ambiguous_df)
            )
            n_new = dict(rivals_df.groupBy("decided_by").count().collect())
            ambiguous_df = rivals_df.filter("decided_by IS NULL").drop("decided_by")
            for feature in features:
                n_positive += n_new.get(feature, 0)
                rows.append(
                    (
                        feature,
                        n_positive,
                        n_new.get(feature, 0),
                        table.share(n_positive),
                    )
                )
    schema = "feature_id bigint, n_positive bigint, n_new bigint, dependency double"
    return create_local_df(data.spark, rows, schema)


def _eliminate_rival_classes(
    table: DecisionTable, features: list[int], ambiguous_df: DataFrame | None
) -> DataFrame:
    """Return object_id, label, rivals (a mask) and decided_by (the feature that emptied it)."""
    cohort = table.cohorts[0]._replace(column="label")
    objects = table.rows
    if ambiguous_df is not None:
        objects = objects.with_rows(objects.frame.join(ambiguous_df, OBJECT_KEY))
    passthrough_columns = OBJECT_KEY if ambiguous_df is None else ambiguous_df.columns
    packed_df, positions = objects.packed(
        features, {name: F.col(name) for name in passthrough_columns}
    )

    def update_rivals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_into_blocks(batches, len(positions), len(cohort.labels)):
            block = cohort.block(batch, to_feature_columns(batch["values"], positions))
            rivals = block.rivals([])
            n_ambiguous_steps = np.zeros(len(batch), np.int64)
            if "rivals" in passthrough_columns:
                previous_rivals = batch["rivals"].flatten().to_numpy().view(np.uint64)
                rivals &= previous_rivals.reshape(len(batch), -1).T
            for feature in features:
                rivals &= block.rivals([feature])
                n_ambiguous_steps += rivals.any(axis=0)
            words = rivals.T.ravel().view(np.int64)
            offsets = np.arange(len(batch) + 1) * len(rivals)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in OBJECT_KEY},
                    "rivals": pa.ListArray.from_arrays(offsets, words),
                    "decided_by": pa.array([*features, None], pa.int64()).take(
                        n_ambiguous_steps
                    ),
                }
            )

    schema = f"{packed_df.select(OBJECT_KEY).schema.toDDL()}, rivals array<long>, decided_by long"
    return packed_df.mapInArrow(update_rivals, schema)


def pair_dependency(data: Dataset) -> DataFrame:
    """Score every feature pair to find features that are weak individually but strong together.

    Returns feature_a, feature_b, n_positive, n_joint_only (positive for the pair but for neither
    feature alone) and dependency. To avoid one row per object and pair, each task pre-aggregates
    its partition and only the counts are shuffled. Large feature sets are split into chunks and
    loaded two chunks at a time.
    """
    feature_ids = data.feature_ids
    chunk_size = max(1, data.features_per_load // 2)
    chunks = [
        feature_ids[start : start + chunk_size]
        for start in range(0, max(len(feature_ids), 1), chunk_size)
    ]
    with DecisionTable(data) as table:
        return union_all(
            materialize(_count_pairs(table.load({*left, *right}), left, right))
            for left, right in combinations_with_replacement(chunks, 2)
        )


def _count_pairs(table: DecisionTable, left: list[int], right: list[int]) -> DataFrame:
    cohort = table.cohorts[0]
    left, right = ([f for f in chunk if cohort.n_values[f]] for chunk in (left, right))
    features = sorted({*left, *right})
    pairs = [(a, b) for a in left for b in right if a < b]
    packed_df, positions = table.rows.packed(features, {cohort.column: F.col("label")})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(pairs), 2), np.int64)
        for batch in split_into_blocks(batches, len(positions), len(cohort.labels)):
            block = cohort.block(batch, to_feature_columns(batch["values"], positions))
            rivals = {f: block.rivals([f]) for f in features}
            is_ambiguous = {f: rivals[f].any(axis=0) for f in features}
            for i, (a, b) in enumerate(pairs):
                n_ambiguous = np.count_nonzero((rivals[a] & rivals[b]).any(axis=0))
                counts[i, 0] += block.n_objects - n_ambiguous
                counts[i, 1] += (
                    np.count_nonzero(is_ambiguous[a] & is_ambiguous[b]) - n_ambiguous
                )
        columns = np.hstack([np.array(pairs, np.int64).reshape(-1, 2), counts]).T
        yield pa.record_batch(
            list(columns), ["feature_a", "feature_b", "positive", "joint_only"]
        )

    return (
        packed_df.mapInArrow(
            count_partition,
            "feature_a long, feature_b long, positive long, joint_only long",
        )
        .groupBy("feature_a", "feature_b")
        .agg(
            F.expr("sum(positive) AS n_positive"),
            F.expr("sum(joint_only) AS n_joint_only"),
        )
        .selectExpr("*", f"n_positive / {max(cohort.n_objects, 1)}D AS dependency")
    )


def class_confusion(table: DecisionTable, features: Collection[int]) -> DataFrame:
    """Count each class's objects that also fall within another class's ranges.

    Returns label, other_label, n_confused and share.
    """
    (cohort,) = table.load(features).cohorts
    packed_df, positions = table.rows.packed(features, {cohort.column: F.col("label")})
    classes = table.data.classes

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_into_blocks(
            batches, len(positions) + WORD_BITS, len(cohort.labels)
        ):
            class_idx, other_idx, counts = cohort.block(
                batch, to_feature_columns(batch["values"], positions)
            ).confusions()
            labels = {
                "label": cohort.labels.take(class_idx),
                "other_label": cohort.labels.take(other_idx),
            }
            yield pa.record_batch(labels | {"n": counts})

    schema = f"label {classes.label_type}, other_label {classes.label_type}, n long"
    return materialize(
        packed_df.mapInArrow(count_partition, schema)
        .groupBy("label", "other_label")
        .agg(F.expr("sum(n) AS n_confused"))
        .join(classes.lookup, "label")
        .selectExpr(
            "label", "other_label", "n_confused", "n_confused / n_objects AS share"
        )
    )
