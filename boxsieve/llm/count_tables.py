"""Build hash-partitioned n-gram count tables and join document n-grams against them.

A *block* is a few megabytes of documents, with their words replaced by hashes. Its n-grams are
exploded into 64-bit keys, which the ``waves`` module counts and joins shard by shard. A *count
table* has one row per shard, holding the shard's sorted keys and their counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsieve.frames import union_all
from boxsieve.llm.documents import select_id_and_text
from boxsieve.llm.packing import (
    LARGE_ROW_WRITE_OPTIONS,
    KeyCounts,
    entries_of,
    encode_varints,
    decode_varints,
)
from boxsieve.llm.waves import RangeSharder, Wave, align_responses_to_keys, plan_waves
from boxsieve.llm.words import split_batches, split_words
from boxsieve.storage import ScratchDir, new_shared_folder, write_table

NGRAMS_PER_SHARD = 1 << 20

_BLOCK_SCHEMA = "block long, n_words long, doc_ids array<long>, lengths binary, vocabulary binary, codes binary"


@dataclass(frozen=True)
class Block:
    """A decoded batch of consecutive documents, as processed by a Spark task."""

    doc_ids: pa.Array
    lengths: np.ndarray  # Word count of each document
    hashes: np.ndarray  # Word hashes of all documents, concatenated

    @classmethod
    def unpack(cls, row: pa.RecordBatch | pa.Table) -> Block:
        def read_array(col_name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(row[col_name][0].as_buffer(), dtype)

        hashes = read_array("vocabulary", np.uint64)[
            decode_varints(read_array("codes", np.uint8))
        ]
        return cls(row["doc_ids"][0].values, read_array("lengths", np.int64), hashes)


#: Returns the n-gram keys of a block, with one entry per occurrence to be counted.
NgramExtractor = Callable[[Block], np.ndarray]
BlockSummarizer = Callable[[Block, np.ndarray], pa.Table]


@dataclass(frozen=True)
class CountTable:
    """Sharded n-gram counts. Persist both fields to reuse the table."""

    shards: DataFrame
    n_shards: int

    def rows(self) -> DataFrame:
        """Unpack the table into ``(key, count)`` rows."""

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for keys, counts in map(entries_of, batches):
                yield pa.record_batch({"key": keys.view(np.int64), "count": counts})

        return self.shards.mapInArrow(unpack, "key long, count long")


def write_blocks(
    documents: DataFrame, scratch: ScratchDir, fold_case: bool = False
) -> DataFrame:
    """Tokenize the documents once and write them as blocks for all downstream steps to reuse.

    If ``fold_case`` is set, A-Z are lowercased first.
    """
    pack_fn = partial(_pack_blocks, fold_case=fold_case)
    return scratch.write(
        select_id_and_text(documents).mapInArrow(pack_fn, _BLOCK_SCHEMA),
        options=LARGE_ROW_WRITE_OPTIONS,
    )


class Ngrams:
    """The n-grams of persisted blocks, with at most ``max_ngrams_per_word`` n-grams per word."""

    def __init__(
        self, blocks: DataFrame, ngrams_of: NgramExtractor, max_ngrams_per_word: int
    ):
        self._blocks, self._ngrams_of = blocks, ngrams_of
        self.n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
        self._n_ngrams = self.n_words * max_ngrams_per_word
        self._n_shards = self._n_ngrams // NGRAMS_PER_SHARD + 1

    def exploded(self, n_shards: int) -> Iterator[Wave]:
        """Yield each block's distinct n-grams and their per-block counts, one wave at a time."""
        count_fn = partial(_count_ngrams_in_range, ngrams_of=self._ngrams_of)
        return plan_waves(
            self._blocks, count_fn, _EqualWidthSharding(n_shards), self._n_ngrams
        )

    def count(self, min_count: int) -> CountTable:
        """Count n-grams occurring at least ``min_count`` times and write to the shared folder."""
        spark = self._blocks.sparkSession
        count_dfs = [
            write_table(
                wave.count(min_count),
                new_shared_folder(spark, "counts"),
                options=LARGE_ROW_WRITE_OPTIONS,
            )
            for wave in self.exploded(self._n_shards)
        ]
        return CountTable(union_all(count_dfs), self._n_shards)

    def map_with_counts(
        self,
        table: CountTable | None,
        summarize: BlockSummarizer,
        schema: str,
        scratch: ScratchDir,
    ) -> DataFrame:
        """Join every n-gram to its count, and reduce each block to rows of ``schema``.

        ``summarize`` receives a block and one count per key returned by ``ngrams_of``, in the same
        order. Keys missing from the table get a count of 0. If ``table`` is None, the n-grams that
        occur at least twice in the blocks themselves are counted, reusing the join's shuffle.
        """
        ngrams_of = self._ngrams_of

        def summarize_block(row: pa.Table, responses: pa.Table) -> pa.Table:
            block = Block.unpack(row)
            return summarize(
                block, align_responses_to_keys(ngrams_of(block), responses)
            )

        response_dfs = [
            scratch.write(
                wave.join(table.shards if table else wave.count(2)),
                options=LARGE_ROW_WRITE_OPTIONS,
            )
            for wave in self.exploded(table.n_shards if table else self._n_shards)
        ]
        by_block = self._blocks.groupBy("block").cogroup(
            union_all(response_dfs).groupBy("block")
        )
        return by_block.applyInArrow(summarize_block, schema)


@dataclass(frozen=True)
class _EqualWidthSharding(RangeSharder):
    """Range sharder with equal-width shards, since hashed keys are uniformly distributed."""

    n_shards: int

    def __len__(self) -> int:
        return self.n_shards

    def of(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> 32) * np.uint64(self.n_shards) >> 32).view(np.int64)

    def first_key(self, shard: int) -> int:
        return ((shard << 32) + self.n_shards - 1) // self.n_shards << 32


def _count_ngrams_in_range(
    row: pa.RecordBatch, first_key: int, last_key: int, ngrams_of: NgramExtractor
) -> KeyCounts:
    keys = ngrams_of(Block.unpack(row))
    return np.unique(
        keys.compress((first_key <= keys) & (keys <= last_key)), return_counts=True
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], fold_case: bool
) -> Iterator[pa.RecordBatch]:
    for block_id, documents in enumerate(
        split_batches(batches), TaskContext.get().partitionId() << 32
    ):
        words = split_words(
            pc.ascii_lower(documents["text"]) if fold_case else documents["text"]
        )
        yield pa.record_batch(
            {
                "block": [block_id],
                "n_words": [len(words.codes)],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(documents)], documents["doc_id"]
                ),
                "lengths": [words.lengths.tobytes()],
                "vocabulary": [words.vocabulary_hashes().tobytes()],
                "codes": [encode_varints(words.codes)[0].tobytes()],
            }
        )
