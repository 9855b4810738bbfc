"""Approximate nearest neighbor search over a set of features.

The standardised points are sorted along a few randomly rotated and shifted Z-order curves. Points
that are close in space are usually close on at least one of the curves, so each is compared only
with a fixed-size window around it. The sorted points are split into overlapping buckets of a fixed
size. As a result, the work per object is constant, even a large group of identical points is spread
over many tasks, and the result does not depend on the partitioning.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsieve.frames import broadcast_if_small, get_column_type, create_local_df
from boxsieve.functions.masks import array_sql
from boxsieve.functions.values import value_column
from boxsieve.sources.dataset import OBJECT_KEY, Dataset
from boxsieve.storage import materialize, repartition_small_input

N_CURVES = 4
# Points are processed in chunks of this size; the search window adds one chunk on either side.
STRIDE = 256
GRID_BITS = 32
BUCKET_POINTS = 32 * STRIDE


def nearest_neighbors(
    data: Dataset, features: Collection[int], seed: int = 42
) -> DataFrame:
    """Find an approximate nearest neighbor for each object that has values for all ``features``.

    Returns object_id, label, neighbor_id, neighbor_label and dist2, the exact sum of squared
    differences, each divided by the feature's variance. Constant features are skipped. Labels do
    not affect the search.
    """
    columns = [value_column(feature) for feature in sorted(features)]
    points_df = data.wide(features).select(*OBJECT_KEY, *columns).dropna(subset=columns)
    id_type, label_type = (get_column_type(points_df, name) for name in OBJECT_KEY)
    schema = (
        f"object_id {id_type}, label {label_type},"
        f" neighbor_id {id_type}, neighbor_label {label_type}, dist2 double"
    )
    n_points, means, variances = points_df.selectExpr(
        "count(*)",
        array_sql(f"avg({c})" for c in columns),
        # Give constant features an infinite variance so that they scale to zero.
        array_sql(
            f"if(min({c}) < max({c}), var_pop({c}), double('inf'))" for c in columns
        ),
    ).first()
    if n_points < 2 or not columns:
        return create_local_df(data.spark, [], schema)
    means, stddevs = np.array(means), np.sqrt(variances)
    # The search uses rounded scales, since their last digits depend on the order of summation.
    scales = np.array([float(f"{stddev:.5e}") for stddev in stddevs])

    def to_matrix(batch: pa.RecordBatch) -> np.ndarray:
        return np.column_stack([batch[name].to_numpy() for name in columns])

    def add_z_order_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Upper bound on the distance of a standardised point from the origin.
        radius = np.sqrt(n_points * len(columns))
        for batch in batches:
            normalized = (to_matrix(batch) - means) / scales / radius
            for curve in range(N_CURVES):
                yield batch.append_column(
                    "position", _compute_z_order_keys(normalized, curve, seed)
                )

    def search_bucket(key: tuple, bucket: pa.Table) -> pa.Table:
        rows = bucket.sort_by("rank")
        query_idx = np.flatnonzero(
            rows["rank"].to_numpy() // BUCKET_POINTS == key[0].as_py()
        )
        values = to_matrix(rows)
        id_codes = (
            rows["object_id"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        neighbor_idx = _find_nearest_in_window(values / scales, id_codes)[query_idx]
        diffs = values[query_idx] - values[neighbor_idx]
        return pa.table(
            {
                "object_id": rows["object_id"].take(query_idx),
                "label": rows["label"].take(query_idx),
                "neighbor_id": rows["object_id"].take(neighbor_idx),
                "neighbor_label": rows["label"].take(neighbor_idx),
                "dist2": np.square(diffs / stddevs).sum(axis=1),
                "closeness": np.square(diffs / scales).sum(axis=1),
            }
        )

    keyed_df = repartition_small_input(points_df, N_CURVES * len(columns)).mapInArrow(
        add_z_order_keys, f"{points_df.schema.toDDL()}, position binary"
    )
    buckets = (f"(rank + {offset}) div {BUCKET_POINTS}" for offset in (-STRIDE, STRIDE))
    return (
        _with_global_rank(keyed_df, "position", "object_id")
        .selectExpr(
            "* EXCEPT (position)",
            f"explode(array_distinct({array_sql(buckets)})) AS bucket",
        )
        .groupBy("bucket")
        .applyInArrow(search_bucket, f"{schema}, closeness double")
        .filter("neighbor_id <> object_id")
        .groupBy(OBJECT_KEY)
        .agg(
            F.expr("min(struct(closeness, neighbor_id, neighbor_label, dist2)) AS best")
        )
        .select(*OBJECT_KEY, "best.neighbor_id", "best.neighbor_label", "best.dist2")
    )


def _with_global_rank(df: DataFrame, *order: str) -> DataFrame:
    """Add each row's global ``rank``: its partition's offset plus its index in that partition."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The low 33 bits of this id are the row's index within its partition.
    row_index = f"monotonically_increasing_id() % {1 << 33} AS place"
    indexed_df = materialize(
        sorted_df.selectExpr("*", "spark_partition_id() AS part", row_index)
    )
    sizes_df = indexed_df.groupBy("part").count()
    offsets_df = sizes_df.selectExpr(
        "part", "sum(count) OVER (ORDER BY part) - count AS start"
    )
    joined_df = indexed_df.join(
        broadcast_if_small(offsets_df, 2 * len(indexed_df.inputFiles())), "part"
    )
    return joined_df.selectExpr(*df.columns, "start + place AS rank")


def _compute_z_order_keys(points: np.ndarray, curve: int, seed: int) -> pa.Array:
    """Compute sort keys for points in the unit ball: the curve index, then interleaved bits."""
    n_points, n_dimensions = points.shape
    rng = np.random.default_rng([seed, curve])
    rotation, _ = np.linalg.qr(rng.normal(size=(n_dimensions, n_dimensions)))
    in_unit_cube = (points @ rotation + 1) / 4 + rng.uniform(0, 0.5, n_dimensions)
    grid_coords = (in_unit_cube * (2.0**GRID_BITS - 1)).astype(">u4")
    bits = np.unpackbits(
        grid_coords.view(np.uint8).reshape(n_points, n_dimensions, -1), axis=2
    )
    interleaved = np.packbits(bits.transpose(0, 2, 1).reshape(n_points, -1), axis=1)
    keys = np.hstack([np.full((n_points, 1), curve, np.uint8), interleaved])
    key_array = pa.Array.from_buffers(
        pa.binary(keys.shape[1]), n_points, [None, pa.py_buffer(keys)]
    )
    return key_array.cast(pa.binary())


def _find_nearest_in_window(points: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each point, return the index of the nearest point in its window with a different id."""
    neighbor_idx = np.empty(len(points), np.int64)
    for start in range(0, len(points), STRIDE):
        chunk = slice(start, start + STRIDE)
        window = slice(max(0, start - STRIDE), start + 2 * STRIDE)
        # Center on a nearby point to minimise precision loss in the products below.
        origin = np.median(points[chunk], axis=0)
        candidates = points[window] - origin
        scores = (points[chunk] - origin) @ (-2 * candidates.T) + np.square(
            candidates
        ).sum(axis=1)
        scores[ids[chunk, None] == ids[window]] = np.inf
        neighbor_idx[chunk] = window.start + scores.argmin(axis=1)
    return neighbor_idx
