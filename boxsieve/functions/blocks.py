"""Vectorized operations on a batch of objects, for jobs that evaluate hundreds of feature sets.

In SQL, each pass would need thousands of expressions that change from one pass to the next, so
Spark would spend longer compiling than executing. Missing values are NaN throughout.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boxsieve.functions.masks import WORD_BITS
from boxsieve.functions.means import mean_from_part_sums, split_into_parts

BLOCK_WORDS = 1 << 22
# Distance matrices are computed in chunks of this many entries so that they fit in the CPU cache.
DISTANCE_CHUNK = 1 << 16


class ClassRanges(NamedTuple):
    """Per-class minimum, maximum and mean of one feature; NaN for a class with no values."""

    lo: np.ndarray
    hi: np.ndarray
    center: np.ndarray


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], n_features: int, n_classes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to bound the memory used by masks, for any number of features and classes."""
    block_size = max(
        1, BLOCK_WORDS // (max(n_features, 1) * (n_classes // WORD_BITS + 1))
    )
    for batch in batches:
        for offset in range(0, batch.num_rows, block_size):
            yield batch.slice(offset, block_size)


def as_values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric column to doubles, replacing nulls and infinities with NaN."""
    values = column.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return np.where(np.isinf(values), np.nan, values)


def arrays_to_matrix(
    arrays: pa.Array | pa.ChunkedArray, indices: np.ndarray
) -> np.ndarray:
    """Gather ``indices`` from each array into an (arrays, indices) matrix; NaN where missing."""
    lengths = pc.list_value_length(arrays).fill_null(0).to_numpy()[:, None]
    flat = as_values(pc.list_flatten(arrays))
    if (lengths == len(indices)).all() and (indices == np.arange(len(indices))).all():
        return flat.reshape(len(lengths), len(indices))
    offsets = np.cumsum(lengths, axis=0) - lengths
    in_bounds = (indices >= 0) & (indices < lengths)
    return np.append(flat, np.nan)[np.where(in_bounds, offsets + indices, -1)]


def to_feature_columns(
    arrays: pa.Array | pa.ChunkedArray, indices: dict[int, int]
) -> dict[int, np.ndarray]:
    """Transpose per-object arrays into per-feature columns, given each feature's array index."""
    matrix = arrays_to_matrix(arrays, np.array(list(indices.values()), np.int64))
    return dict(zip(indices, np.ascontiguousarray(matrix.T)))


def merge_ranges(
    shape: int | tuple[int, ...],
    indices: np.ndarray | tuple[np.ndarray, ...],
    lo: np.ndarray,
    hi: np.ndarray,
    part_sums: np.ndarray,
    count: np.ndarray,
) -> ClassRanges:
    """Merge partial aggregates that share an index. Sums are split into parts; see ``means``."""
    mins, maxs = np.full((2, *np.atleast_1d(shape)), np.nan)
    sums = np.zeros((len(part_sums), *mins.shape))
    counts = np.zeros(mins.shape)
    with np.errstate(invalid="ignore", over="ignore"):
        np.fmin.at(mins, indices, lo)
        np.fmax.at(maxs, indices, hi)
        for total, part in zip(sums, part_sums):
            np.add.at(total, indices, np.where(count > 0, part, 0.0))
        np.add.at(counts, indices, count.astype(np.float64))
    return ClassRanges(
        mins, maxs, np.clip(mean_from_part_sums(sums, counts), mins, maxs)
    )


def build_class_masks(n_classes: int) -> np.ndarray:
    """Return the single-bit mask of each class, as a (words, classes) matrix."""
    class_indices = np.arange(n_classes, dtype=np.uint64)
    masks = np.zeros((max(1, -(-n_classes // WORD_BITS)), n_classes), np.uint64)
    masks[class_indices // WORD_BITS, class_indices] = (
        np.uint64(1) << class_indices % WORD_BITS
    )
    return masks


def compute_class_masks(
    values: np.ndarray, ranges: ClassRanges, full_mask: np.ndarray
) -> np.ndarray:
    """Return each value's mask, as a (words, values) matrix. Missing values get ``full_mask``.

    The mask only changes at the start of a range or just past its end, so one binary search per
    value finds its bin. Masks are built only for non-empty bins.
    """
    valid_classes = np.flatnonzero(~np.isnan(ranges.lo))
    with np.errstate(over="ignore"):
        edges = np.concatenate(
            [ranges.lo[valid_classes], np.nextafter(ranges.hi[valid_classes], np.inf)]
        )
    order = np.argsort(edges)
    bin_indices = np.searchsorted(np.append(edges[order], np.nan), values, "right")
    is_occupied = np.zeros(len(edges) + 2, bool)
    is_occupied[bin_indices] = True
    bin_to_column = np.cumsum(is_occupied) - is_occupied
    word, bit = np.divmod(
        np.append(valid_classes, valid_classes)[order].astype(np.uint64), WORD_BITS
    )
    bit_flips = np.zeros((len(full_mask), bin_to_column[-1] + 1), np.uint64)
    np.bitwise_xor.at(bit_flips, (word, bin_to_column[1:-1]), np.uint64(1) << bit)
    masks = np.bitwise_xor.accumulate(bit_flips, axis=1)
    masks[:, -1:] = full_mask
    return masks.take(bin_to_column[bin_indices], axis=1)


def compute_squared_distances(values: np.ndarray, ranges: ClassRanges) -> np.ndarray:
    """Return squared distances to the class centers, which must broadcast against ``values``.

    The result is 0 where either the value or the center is missing.
    """
    with np.errstate(over="ignore"):
        diffs = values - ranges.center
        diffs *= diffs
    return np.fmax(diffs, 0.0, out=diffs)


def compute_own_class_membership(distances: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Return each object's membership in its own class, using inverse distance weighting.

    ``distances`` has shape (classes, objects). Classes at distance zero share all weight equally.
    """
    with np.errstate(invalid="ignore"):
        weights = distances.min(axis=0) / distances
    np.copyto(weights, 1.0, where=np.isnan(weights))
    return weights[own, np.arange(len(own))] / weights.sum(axis=0)


class Block:
    """An in-memory batch of objects, evaluated against class ranges that may cover a larger table.

    Positive counts and boundary weights are additive, so table totals are the sums over blocks.
    """

    def __init__(
        self,
        own: np.ndarray,
        n_classes: int,
        values: Mapping[int, np.ndarray],
        ranges: Mapping[int, ClassRanges] | None = None,
    ):
        """``own`` holds each object's class index. ``ranges`` defaults to this block's ranges."""
        self.n_objects = len(own)
        self._own = own
        self._n_classes = n_classes
        self._values = values
        self._ranges = dict(ranges or {})
        class_masks = build_class_masks(n_classes)
        self._all_classes = np.bitwise_or.reduce(class_masks, axis=1, keepdims=True)
        self._other_classes = self._all_classes ^ class_masks.take(own, axis=1)
        self._masks: dict[int, np.ndarray] = {}

    def positives(self, *subsets: Collection[int]) -> list[int]:
        """Count, for each feature set, the objects that match only their own class."""
        return [
            self.n_objects - int(np.count_nonzero(self.ambiguous(subset)))
            for subset in subsets
        ]

    def boundary_weights(self, *subsets: Collection[int]) -> list[float]:
        """Sum, for each feature set, the ambiguous objects' membership in their own class."""
        return [self._boundary_weight(sorted(subset)) for subset in subsets]

    def ambiguous(self, features: Collection[int]) -> np.ndarray:
        """Flag the objects that match at least one class other than their own."""
        return np.bitwise_or.reduce(self.rivals(features), axis=0) != 0

    def rivals(self, features: Collection[int]) -> np.ndarray:
        """Return masks of the other classes each object matches, as a (words, objects) matrix."""
        other_matches = self._other_classes.copy()
        for feature in features:
            if feature not in self._masks:
                values = self._values[feature]
                ranges = self._ranges_of(feature)
                self._masks[feature] = compute_class_masks(
                    values, ranges, self._all_classes
                )
            other_matches &= self._masks[feature]
        return other_matches

    def confusions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count objects per (own class, other matching class) pair, using all features."""
        words = np.ascontiguousarray(self.rivals(self._values).T, "<u8")
        rows, other_classes = np.nonzero(
            np.unpackbits(words.view(np.uint8), axis=1, bitorder="little")
        )
        pair_keys = self._own[rows].astype(np.int64) * self._n_classes + other_classes
        unique_keys, counts = np.unique(pair_keys, return_counts=True)
        return *np.divmod(unique_keys, self._n_classes), counts

    def row(self, index: int) -> list[float]:
        """Return one object's class index followed by its feature values."""
        return [float(column[index]) for column in (self._own, *self._values.values())]

    def _boundary_weight(self, features: list[int]) -> float:
        boundary_rows = np.flatnonzero(self.ambiguous(features))
        chunk_size = max(1, DISTANCE_CHUNK // max(1, self._n_classes))
        weight = 0.0
        for start in range(0, len(boundary_rows), chunk_size):
            rows = boundary_rows[start : start + chunk_size]
            distances = np.zeros((self._n_classes, len(rows)))
            for feature in features:
                column_ranges = ClassRanges(
                    *(stat[:, None] for stat in self._ranges_of(feature))
                )
                distances += compute_squared_distances(
                    self._values[feature][rows], column_ranges
                )
            weight += float(
                compute_own_class_membership(distances, self._own[rows]).sum()
            )
        return weight

    def _ranges_of(self, feature: int) -> ClassRanges:
        if feature not in self._ranges:
            values = self._values[feature]
            self._ranges[feature] = merge_ranges(
                self._n_classes,
                self._own,
                values,
                values,
                split_into_parts(values),
                ~np.isnan(values),
            )
        return self._ranges[feature]
