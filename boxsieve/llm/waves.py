"""Sharded count-by-key and join-by-key for text blocks with millions of keys each.

One Spark row per key would be many times larger than the text, so keys are shuffled in packed form:

* A *shard* is a range of the 64-bit key space, sized to fit in a task's memory.
* A block emits one *request* row per shard, holding its distinct keys in that range and their
  counts. This pre-aggregation means a block emits each key only once, however frequent it is.
* A *count table* has one row per shard, holding its sorted keys and a value for each.

The number of shards grows with the corpus, but the partition count and rows per block stay bounded.
A partition holds any number of shards, which its task streams in order. When rows would get too
small, a block emits one row per *bucket* of adjacent shards instead. *Relays*, the intermediate
nodes of a tree aggregation, merge a bucket's rows from many blocks and forward them as if they came
from one block. Lookup *responses* follow the same route in reverse.

Shards are processed in a few sequential *waves* to limit how much shuffle data is on disk at a
time.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from boxsieve.llm.packing import (
    KeyCounts,
    entries_of,
    encode_varints,
    pack_counts_by_shard,
    sum_by_key,
    decode_varints,
)
from boxsieve.llm.words import from_binary_buffers, to_binary_buffers, dense_ranks, runs

MAX_WAVES = 4
MIN_SHARDS_PER_WAVE = 48
#: The minimum average number of keys per row, and the maximum average number of keys per relay.
MIN_ROW_KEYS = 64
RELAY_KEYS = 1 << 20

COUNT_TABLE_SCHEMA = "shard long, keys binary, counts binary"
_REQUEST_SCHEMA = "shard long, block long, keys binary, counts binary"
_RESPONSE_SCHEMA = "shard long, block long, counts binary"

#: Counts the keys of one block, passed as a single-row batch, within an inclusive key range.
KeyCounter = Callable[[pa.RecordBatch, int, int], KeyCounts]


class RangeSharder(ABC):
    """Range-partitions the key space into shards, numbered in key order."""

    @abstractmethod
    def __len__(self) -> int: ...

    @abstractmethod
    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each key."""

    @abstractmethod
    def first_key(self, shard: int) -> int:
        """Return a shard's lower bound, or the last shard's exclusive end for ``len(self)``."""

    def add_up(self, shard: int, parts: Iterable[KeyCounts]) -> KeyCounts:
        """Merge a shard's partial counts into sorted keys and their total counts."""
        return sum_by_key(parts)


@dataclass(frozen=True)
class _ShardBuckets:
    """Groups a wave's shards into buckets of ``2 ** bits``, each identified by its first shard."""

    shards: RangeSharder
    wave: range
    bits: int

    def of(self, shard: Column) -> Column:
        bucket_start = F.shiftleft(F.shiftright(shard, self.bits), self.bits)
        return F.greatest(bucket_start, F.lit(self.wave.start))

    def rows(self, key_counts: KeyCounts, block: int) -> pa.RecordBatch:
        """Pack the sorted keys of a block or relay into one row per bucket."""
        bucket_starts = self.shards.of(key_counts[0]) >> self.bits << self.bits
        rows = pack_counts_by_shard(
            *key_counts, np.maximum(bucket_starts, self.wave.start)
        )
        return rows.add_column(1, "block", pa.array(np.full(len(rows), block)))


class Wave:
    """The keys from all blocks that fall in one contiguous range of shards."""

    def __init__(
        self,
        blocks: DataFrame,
        key_counter: KeyCounter,
        route: list[_ShardBuckets],
        n_keys: int,
    ):
        """``route`` lists the bucketing for each hop, from the coarsest down to single shards."""
        spark = blocks.sparkSession
        self._shards = route[0].shards
        self._numbers = route[0].wave
        n_shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_tasks = max(n_shuffle_partitions, spark.sparkContext.defaultParallelism)
        self._n_partitions = min(n_tasks, len(self._numbers))
        self._hops: list[tuple[_ShardBuckets, GroupedData]] = []

        requests = _build_requests(blocks, key_counter, route[0])
        for buckets, next_buckets in zip(route, route[1:]):
            n_relays = (n_keys << buckets.bits) // len(self._shards) // RELAY_KEYS + 1
            relays = self._by_relay(
                requests, buckets, F.pmod(F.xxhash64("block"), F.lit(n_relays))
            )
            self._hops.append((buckets, relays))
            requests = _forward_requests(relays, next_buckets)
        # An explicit partition count stops AQE from splitting a shard across tasks.
        self.rows = requests.repartition(self._n_partitions, "shard")

    def count(self, min_count: int) -> DataFrame:
        """Return the count table of the keys that occur at least ``min_count`` times."""
        sharder = self._shards

        def aggregate_shard(
            group_key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            shard = group_key[0].as_py()
            keys, counts = sharder.add_up(shard, map(entries_of, batches))
            is_frequent = counts >= min_count
            yield pack_counts_by_shard(
                keys[is_frequent],
                counts[is_frequent],
                np.full(is_frequent.sum(), shard),
            )

        return self.rows.groupBy("shard").applyInArrow(
            aggregate_shard, COUNT_TABLE_SCHEMA
        )

    def join(self, count_table: DataFrame) -> DataFrame:
        """Look up each block's keys in a count table, returning 0 for missing keys.

        The join is by shard, then by key. A shard's table row is large, so it is joined only to
        that shard's first request row. Decode the result with :func:`align_responses_to_keys`.
        """
        row_number = F.row_number().over(Window.partitionBy("shard").orderBy("block"))
        count_table = count_table.filter(
            F.col("shard").between(self._numbers.start, self._numbers.stop - 1)
        )
        count_table = count_table.selectExpr(
            "shard AS table_shard", "struct(keys, counts) AS table"
        )
        joined = self.rows.withColumn("turn", row_number).join(
            count_table.hint("merge"),
            F.expr("shard = table_shard AND turn = 1"),
            "left",
        )
        responses = joined.sortWithinPartitions("shard", "block").mapInArrow(
            _lookup_key_counts, _RESPONSE_SCHEMA
        )
        for buckets, relays in reversed(self._hops):
            relay_responses = self._by_relay(responses, buckets, F.col("block"))
            responses = relays.cogroup(relay_responses).applyInArrow(
                _split_relay_responses, _RESPONSE_SCHEMA
            )
        return responses

    def _by_relay(
        self, rows: DataFrame, buckets: _ShardBuckets, relay: Column
    ) -> GroupedData:
        keyed = rows.withColumns({"bucket": buckets.of(F.col("shard")), "relay": relay})
        return keyed.repartition(self._n_partitions, "bucket", "relay").groupBy(
            "bucket", "relay"
        )


def plan_waves(
    blocks: DataFrame, key_counter: KeyCounter, sharder: RangeSharder, n_keys: int
) -> Iterator[Wave]:
    """Plan the waves for materialized rows with a numeric ``block`` id and ~``n_keys`` in total."""
    rows_per_block = max(n_keys // max(blocks.count(), 1) // MIN_ROW_KEYS, 1)
    first_hop_bits = ((len(sharder) - 1) // rows_per_block).bit_length()
    bits_per_hop = max((RELAY_KEYS // MIN_ROW_KEYS).bit_length() - 1, 1)
    shards_per_wave = max(MIN_SHARDS_PER_WAVE, math.ceil(len(sharder) / MAX_WAVES))
    for start in range(0, len(sharder), shards_per_wave):
        shard_range = range(start, min(start + shards_per_wave, len(sharder)))
        route = [
            _ShardBuckets(sharder, shard_range, bits)
            for bits in [*range(first_hop_bits, 0, -bits_per_hop), 0]
        ]
        yield Wave(blocks, key_counter, route, n_keys)


def align_responses_to_keys(keys: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Return the looked-up value for each of a block's keys, which may be unsorted or duplicated.

    ``answers`` must hold all of the block's responses. Sorted by shard, their values line up with
    the sorted distinct keys.
    """
    packed, _ = to_binary_buffers(answers.sort_by("shard")["counts"].combine_chunks())
    return decode_varints(packed)[dense_ranks(keys)]


def _build_requests(
    blocks: DataFrame, key_counter: KeyCounter, buckets: _ShardBuckets
) -> DataFrame:
    first_key, end_key = map(
        buckets.shards.first_key, (buckets.wave.start, buckets.wave.stop)
    )

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            yield buckets.rows(
                key_counter(block, first_key, end_key - 1), block["block"][0].as_py()
            )

    return blocks.mapInArrow(emit_requests, _REQUEST_SCHEMA)


def _forward_requests(relays: GroupedData, buckets: _ShardBuckets) -> DataFrame:
    def merge_requests(rows: pa.Table) -> pa.Table:
        key_counts = sum_by_key(map(entries_of, rows.to_batches()))
        return pa.Table.from_batches(
            [buckets.rows(key_counts, rows["relay"][0].as_py())]
        )

    return relays.applyInArrow(merge_requests, _REQUEST_SCHEMA)


def _lookup_key_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up the streamed request rows, keeping one count table shard in memory at a time."""

    def lookup_counts(keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(table_keys[:-1], keys)
        return np.where(table_keys[indices] == keys, table_counts[indices], 0)

    table_keys, table_counts = empty_shard = np.zeros(1, np.uint64), np.zeros(
        1, np.int64
    )
    for rows in (
        batch[run] for batch in batches for run in runs(batch["shard"].to_numpy())
    ):
        if rows["turn"][0].as_py() == 1:
            table = pa.RecordBatch.from_struct_array(rows["table"][:1].drop_null())
            table_keys, table_counts = entries_of(table) if len(table) else empty_shard
        yield _build_response_batch(rows, lookup_counts)


def _split_relay_responses(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Split a relay's responses into one response per request row that it merged."""
    batch = pa.concat_batches(rows.to_batches())
    return pa.Table.from_batches(
        [
            _build_response_batch(
                batch, lambda keys: align_responses_to_keys(keys, answers)
            )
        ]
    )


def _build_response_batch(
    rows: pa.RecordBatch, lookup_fn: Callable[[np.ndarray], np.ndarray]
) -> pa.RecordBatch:
    data, offsets = to_binary_buffers(rows["keys"])
    keys = data.view(np.uint64)
    packed, varint_offsets = encode_varints(lookup_fn(keys))
    encoded_counts = from_binary_buffers(
        packed, varint_offsets[offsets // keys.itemsize]
    )
    return pa.record_batch(
        {"shard": rows["shard"], "block": rows["block"], "counts": encoded_counts}
    )
