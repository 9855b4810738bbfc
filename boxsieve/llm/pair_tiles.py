"""Exact pair counts for frequency-ranked ids, computed by tiling the co-occurrence matrix.

The ids on each axis are range-partitioned into *bands* with roughly equal occurrence counts. A row
band and a column band define a *tile*, so tiles are balanced in work but vary widely in area. Tiles
of frequent ids are small and dense, and are counted by direct array indexing. Tiles of rare ids are
large and sparse, and are stored as sorted coordinates. A pair's *key* is its linear index across
the concatenated tiles, so no hashing is needed. A matrix with more cells than a 64-bit key can
address is split at band boundaries into *panels*, which are counted sequentially.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsieve.frames import TooLargeError, union_all
from boxsieve.llm.packing import (
    LARGE_ROW_WRITE_OPTIONS,
    KeyCounts,
    entries_of,
    pack_counts_by_shard,
    sum_by_key,
)
from boxsieve.llm.waves import (
    COUNT_TABLE_SCHEMA,
    RangeSharder,
    Wave,
    align_responses_to_keys,
    plan_waves,
)
from boxsieve.ordering import with_row_number
from boxsieve.storage import ScratchDir

PAIRS_PER_TILE = 1 << 20
#: Caps the distinct pairs per tile for a skewed id whose count exceeds a whole band's share.
MAX_BAND_IDS = 1 << 20
#: Tiles with at most this many cells are aggregated in a dense array.
MAX_DENSE_CELLS = 1 << 22
#: Within a block, only pairs with both ids below this are frequent enough to count densely.
DENSE_CORNER_SIZE = 512
MAX_PANEL_CELLS = (1 << 64) - 1

#: Returns the left and right ids of all pairs in a block, which is passed as a single-row batch.
PairExtractor = Callable[[pa.RecordBatch | pa.Table], tuple[np.ndarray, np.ndarray]]


def assign_frequency_ids(
    counts: DataFrame, key: list[str], scratch: ScratchDir
) -> DataFrame:
    """Add a 1-based ``id`` in descending ``count`` order, breaking ties by ``key``."""
    return with_row_number(counts, [F.desc("count"), *key], "id", scratch)


@dataclass(frozen=True)
class Tiling(RangeSharder):
    """The tiles of one panel, in row-major order. Keys within a tile are column-major."""

    #: Band boundaries as unsigned integers: the first id of each band, then the last id plus one.
    rows: np.ndarray
    columns: np.ndarray

    def __post_init__(self) -> None:
        if self.first_key(len(self)) >> 64:
            raise TooLargeError("a panel must have fewer than 2 ** 64 cells")

    def __len__(self) -> int:
        return (len(self.rows) - 1) * (len(self.columns) - 1)

    def first_key(self, shard: int) -> int:
        row, column = divmod(shard, len(self.columns) - 1)
        height = int(self.rows[row + 1] - self.rows[row]) if column else 0
        n_rows_above = int(self.rows[row] - self.rows[0])
        return n_rows_above * int(self.columns[-1]) + int(self.columns[column]) * height

    def holds(self, left: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the left ids that fall in this panel."""
        return (int(self.rows[0]) <= left) & (left < int(self.rows[-1]))

    def keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Encode id pairs as keys. All pairs must fall in this panel."""
        left = left.astype(np.uint64)
        right = right.astype(np.uint64)
        row = np.searchsorted(self.rows[1:], left, "right")
        return (
            self._origins()[row]
            + right * np.diff(self.rows)[row]
            + (left - self.rows[row])
        )

    def pairs(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode keys into left and right ids; the inverse of :meth:`keys`."""
        row = np.searchsorted(self._origins()[1:], keys, "right")
        right, row_offset = np.divmod(
            keys - self._origins()[row], np.diff(self.rows)[row]
        )
        return self.rows[row] + row_offset, right

    def of(self, keys: np.ndarray) -> np.ndarray:
        left, right = self.pairs(keys)
        row = np.searchsorted(self.rows[1:], left, "right")
        return row * (len(self.columns) - 1) + np.searchsorted(
            self.columns[1:], right, "right"
        )

    def tally(
        self, left: np.ndarray, right: np.ndarray, first_key: int, last_key: int
    ) -> KeyCounts:
        """Count the pairs in one block whose keys fall in ``[first_key, last_key]``.

        Keys are computed only for pairs in the row bands that overlap this range.
        """

        def in_key_range(keys: np.ndarray) -> np.ndarray:
            return (first_key <= keys) & (keys <= last_key)

        key_bounds = np.array([first_key, last_key], np.uint64)
        first_band, last_band = np.searchsorted(
            self._origins()[1:-1], key_bounds, "right"
        )
        start_id = int(self.rows[first_band])
        end_id = int(self.rows[last_band + 1])
        in_bands = np.flatnonzero((start_id <= left) & (left < end_id))
        left, right = left[in_bands], right[in_bands]
        is_dense = np.maximum(left, right) < DENSE_CORNER_SIZE
        dense_counts = np.bincount(left[is_dense] * DENSE_CORNER_SIZE + right[is_dense])
        cells = np.flatnonzero(dense_counts)
        dense_keys = self.keys(*np.divmod(cells, DENSE_CORNER_SIZE))
        sparse_keys = self.keys(left[~is_dense], right[~is_dense])
        sparse_key_counts = np.unique(
            sparse_keys[in_key_range(sparse_keys)], return_counts=True
        )
        return sum_by_key(
            [
                (
                    dense_keys[in_key_range(dense_keys)],
                    dense_counts[cells[in_key_range(dense_keys)]],
                ),
                sparse_key_counts,
            ]
        )

    def add_up(self, shard: int, parts: Iterable[KeyCounts]) -> KeyCounts:
        base_key = self.first_key(shard)
        n_cells = self.first_key(shard + 1) - self.first_key(shard)
        if n_cells > MAX_DENSE_CELLS:
            return sum_by_key(parts)
        tile = np.zeros(n_cells, np.int64)
        for keys, counts in parts:
            tile += np.bincount(
                (keys - base_key).view(np.int64), counts, n_cells
            ).astype(np.int64)
        cells = np.flatnonzero(tile)
        return cells.view(np.uint64) + base_key, tile[cells]

    def _origins(self) -> np.ndarray:
        """Return the first key of each row band, followed by the total number of cells."""
        return (self.rows - self.rows[0]) * self.columns[-1]


def panels(rows: np.ndarray, columns: np.ndarray) -> Iterator[Tiling]:
    """Group the row bands into as few panels as ``MAX_PANEL_CELLS`` allows."""
    boundaries = rows.tolist()
    max_height = MAX_PANEL_CELLS // int(columns[-1])
    start = 0
    while start < len(boundaries) - 1:
        end = max(
            bisect_right(boundaries, boundaries[start] + max_height) - 1, start + 1
        )
        yield Tiling(rows[start : end + 1], columns)
        start = end


class Pairs:
    """Counts and looks up id pairs in materialized rows with ``block`` and ``n_pairs`` columns.

    The ids must come from :func:`assign_frequency_ids`.
    """

    def __init__(
        self,
        blocks: DataFrame,
        extract_pairs: PairExtractor,
        left_ids: DataFrame,
        right_ids: DataFrame,
    ):
        self._blocks = blocks
        self._pairs_of = extract_pairs
        self._n_pairs = blocks.agg(F.sum("n_pairs")).first()[0] or 0
        n_bands = math.isqrt(self._n_pairs // PAIRS_PER_TILE) + 1
        self._panels = list(
            panels(
                _compute_band_boundaries(left_ids, n_bands),
                _compute_band_boundaries(right_ids, n_bands),
            )
        )

    def count(self, min_count: int, scratch: ScratchDir) -> DataFrame:
        """Return ``(panel, shard, left, right, count)`` for pairs with ``count >= min_count``."""
        return union_all(
            scratch.write(
                _unpack_pair_counts(wave.count(min_count), tiling).withColumn(
                    "panel", F.lit(panel)
                )
            )
            for panel, tiling in enumerate(self._panels)
            for wave in self._waves(tiling)
        )

    def map_with_ids(
        self,
        frequent_pairs: DataFrame,
        transform: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
        scratch: ScratchDir,
    ) -> DataFrame:
        """Map each block to rows of ``schema``, passing ``transform`` its pairs' ids in order.

        ``frequent_pairs`` is the result of :meth:`count` after :func:`assign_frequency_ids`. Pairs
        missing from it get id 0.
        """
        tilings = self._panels
        extract_pairs = self._pairs_of
        response_dfs = []

        def transform_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            left, right = extract_pairs(block)
            ids = np.zeros(len(left), np.int64)
            for panel in responses["panel"].unique().to_pylist():
                in_panel = tilings[panel].holds(left)
                panel_responses = responses.filter(pc.equal(responses["panel"], panel))
                ids[in_panel] = align_responses_to_keys(
                    tilings[panel].keys(left[in_panel], right[in_panel]),
                    panel_responses,
                )
            return transform(block, ids)

        for panel, tiling in enumerate(tilings):
            id_table = scratch.write(
                _build_id_table(frequent_pairs.filter(f"panel = {panel}"), tiling),
                (),
                LARGE_ROW_WRITE_OPTIONS,
            )
            for wave in self._waves(tiling):
                response_df = wave.join(id_table).withColumn("panel", F.lit(panel))
                response_dfs.append(
                    scratch.write(response_df, options=LARGE_ROW_WRITE_OPTIONS)
                )
        by_block = self._blocks.groupBy("block").cogroup(
            union_all(response_dfs).groupBy("block")
        )
        return by_block.applyInArrow(transform_block, schema)

    def _waves(self, tiling: Tiling) -> Iterator[Wave]:
        extract_pairs = self._pairs_of

        def count_block(
            block: pa.RecordBatch, first_key: int, last_key: int
        ) -> KeyCounts:
            return tiling.tally(*extract_pairs(block), first_key, last_key)

        return plan_waves(self._blocks, count_block, tiling, self._n_pairs)


def _unpack_pair_counts(packed_counts: DataFrame, tiling: Tiling) -> DataFrame:
    """Explode a table of packed counts into one row per pair."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            keys, counts = entries_of(tile)
            left, right = (ids.view(np.int64) for ids in tiling.pairs(keys))
            columns = {
                "shard": tiling.of(keys),
                "left": left,
                "right": right,
                "count": counts,
            }
            yield pa.record_batch(columns)

    return packed_counts.mapInArrow(
        unpack, "shard long, left long, right long, count long"
    )


def _build_id_table(pairs: DataFrame, tiling: Tiling) -> DataFrame:
    """Pack the ids of frequency-ranked pairs into one row per tile."""

    def pack(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("right", "ascending"), ("left", "ascending")])
        shard, left, right, ids = map(np.array, tile.columns)
        return pa.Table.from_batches(
            [pack_counts_by_shard(tiling.keys(left, right), ids, shard)]
        )

    return (
        pairs.select("shard", "left", "right", "id")
        .groupBy("shard")
        .applyInArrow(pack, COUNT_TABLE_SCHEMA)
    )


def _compute_band_boundaries(ids: DataFrame, n_bands: int) -> np.ndarray:
    """Split ranked ids into bands of similar total count, using a few thousand histogram bins."""
    histogram = (
        ids.groupBy(F.floor(64 * F.log2("id")))
        .agg(F.max("id") + 1, F.sum("count"))
        .collect()
    )
    _, bin_ends, counts = np.array([(-1, 1, 0), *sorted(histogram)]).T
    cumulative_targets = np.linspace(0, counts.sum(), n_bands + 1)[1:]
    boundaries = np.ceil(np.interp(cumulative_targets, np.cumsum(counts), bin_ends))
    return np.union1d(boundaries, np.arange(0, bin_ends[-1], MAX_BAND_IDS)).astype(
        np.uint64
    )
