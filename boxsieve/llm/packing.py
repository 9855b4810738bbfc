"""Rows that hold many 64-bit keys and their counts each, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from boxsieve.llm.words import (
    from_binary_buffers,
    to_binary_buffers,
    lengths_to_offsets,
    mark_run_starts,
)

#: Parquet options for rows of a megabyte or more, which must not pile up in a row group.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
}

#: Unsigned 64-bit keys, and a count for each.
KeyCounts = tuple[np.ndarray, np.ndarray]

_MERGE_THRESHOLD = 1 << 20


def pack_counts_by_shard(
    keys: np.ndarray, counts: np.ndarray, shards: np.ndarray
) -> pa.RecordBatch:
    """Pack sorted keys and their counts into one row for each shard that occurs."""
    bounds = np.append(np.flatnonzero(mark_run_starts(shards)), len(keys))
    packed, starts = encode_varints(counts)
    return pa.record_batch(
        {
            "shard": shards[bounds[:-1]],
            "keys": from_binary_buffers(keys, bounds * keys.itemsize),
            "counts": from_binary_buffers(packed, starts[bounds]),
        }
    )


def entries_of(rows: pa.RecordBatch) -> KeyCounts:
    """The inverse of :func:`packed_rows`."""
    keys, counts = (to_binary_buffers(rows[name])[0] for name in ("keys", "counts"))
    return keys.view(np.uint64), decode_varints(counts)


def sum_by_key(parts: Iterable[KeyCounts]) -> KeyCounts:
    """Add up counts by key, merging as they come so that memory follows the distinct keys."""

    def merged(pending: list[KeyCounts]) -> KeyCounts:
        keys, counts = map(np.concatenate, zip(*pending))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(mark_run_starts(keys))
        return keys[starts], np.add.reduceat(counts[order], starts)

    pending, n_new = [], 0
    for keys, counts in parts:
        if n_new > _MERGE_THRESHOLD:
            pending, n_new = [merged(pending)], 0
        pending.append((keys, counts))
        n_new += len(keys)
    return merged(pending)


def encode_varints(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Write non-negative integers as base-128 varints; also return where each begins."""
    widths = np.ones(len(numbers), np.int8)
    for bits in range(7, int(numbers.max(initial=0)).bit_length(), 7):
        widths += numbers >= 1 << bits
    starts = lengths_to_offsets(widths)
    packed = np.empty(starts[-1], np.uint8)
    places = starts[:-1]
    while len(numbers):
        more = numbers >= 128
        packed[places] = numbers & 127 | more.view(np.uint8) << 7
        places = places[more] + 1
        numbers = numbers[more] >> 7
    return packed, starts


def decode_varints(packed: np.ndarray) -> np.ndarray:
    """Read varints, each backwards from its last byte."""
    ends = np.flatnonzero(packed < 128)
    numbers = packed[ends].astype(np.int64)
    widths = np.diff(ends, prepend=-1)
    for back in range(1, widths.max(initial=0)):
        longer = np.flatnonzero(widths > back)
        numbers[longer] = numbers[longer] << 7 | packed[ends[longer] - back] & 127
    return numbers
