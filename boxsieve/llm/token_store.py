"""Store a corpus's token ids in Parquet list columns, optimized for selective reads.

The token ids of all documents form one stream, in ascending ``doc_id`` order. A store has two tables:

``documents/``
    ``(shard, doc_id, shard_start, shard_end, token_ids)``, with one sorted file per *shard*, a
    range of doc ids. Offsets are relative to the shard, so shards can be written independently.
``shards/``
    ``(shard, base, n_tokens)``, where ``base`` is the number of tokens in all earlier shards. It is
    written last, so its presence marks the store as complete.

Row groups and pages are small and have min/max indexes on the sorted columns. Reading a few
documents or a range of the stream skips all other pages, and metadata queries read no token data.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boxsieve.frames import broadcast_if_small
from boxsieve.llm.documents import select_id_and_text
from boxsieve.llm.lexicon import TOKEN_IDS_TYPE, WordTokenCache, concat_word_token_ids
from boxsieve.llm.words import (
    from_binary_buffers,
    to_binary_buffers,
    lengths_to_offsets,
    release_memory,
    split_batches,
    split_words,
)

#: Maximum size of each Python worker's word-to-token-ids cache, in bytes.
MEMO_BYTES = 48 << 20
#: Texts are encoded in slices of this size. Encoding a slice uses about 20x its size in memory.
SLICE_BYTES = 1 << 20

_DOCUMENT_SCHEMA = (
    "shard long, doc_id long, shard_start long, shard_end long, token_ids array<int>"
)
_SHARD_SCHEMA = "shard long, base long, n_tokens long"
_ENCODE_BATCH_SIZE = 256
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_IS_PUNCTUATION = bytes(chr(byte) in '.,;:!?")#$%&*' for byte in range(256))


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding and layout options for the token ids.

    Dictionary encoding suits most vocabularies, since a row group uses only a subset of the tokens.
    Delta encoding needs no dictionary page, which helps when reading individual pages.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        use_dictionary = {"dictionary": True, "delta": False}[self.encoding]
        return {
            "compression": self.compression,
            # The v2 writer stores non-dictionary integers as bit-packed deltas.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": use_dictionary,
            "parquet.column.statistics.enabled#token_ids.list.element": False,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


class TokenStore:
    """Reader for an existing token store."""

    def __init__(self, spark: SparkSession, path: str):
        self._documents = spark.read.schema(_DOCUMENT_SCHEMA).parquet(
            f"{path}/documents"
        )
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (offset in the stream), ``n_tokens`` and ``token_ids``.

        Filters on ``doc_id`` are pushed down to the Parquet page indexes.
        """
        return self._placed(self._documents)

    def metadata(self) -> DataFrame:
        """Return the documents without ``token_ids``, so that column's pages are not read."""
        return self.documents().drop("token_ids")

    def stretch(self, start: int, stop: int) -> DataFrame:
        """Return the documents overlapping the stream range ``[start, stop)``, clipped to it."""
        overlapping_shards = self._shards.filter(
            f"greatest(base, {start}) < least(base + n_tokens, {stop})"
        )
        shard_key = F.struct("shard", "base")
        first, last = overlapping_shards.agg(F.min(shard_key), F.max(shard_key)).first()
        if first is None:
            return self.documents().limit(0)
        overlapping_docs = self._documents.filter(
            f"shard > {first.shard} OR shard = {first.shard} AND shard_end > {start - first.base}"
        ).filter(
            f"shard < {last.shard} OR shard = {last.shard} AND shard_start < {stop - last.base}"
        )
        clipped_start = F.greatest("start", F.lit(start))
        n_tokens = (
            F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - clipped_start
        )
        ids = F.slice("token_ids", clipped_start - F.col("start") + 1, n_tokens)
        clipped_columns = {
            "start": clipped_start,
            "n_tokens": n_tokens,
            "token_ids": ids,
        }
        return self._placed(overlapping_docs).withColumns(clipped_columns)

    def _placed(self, documents: DataFrame) -> DataFrame:
        shard_offsets = broadcast_if_small(
            self._shards.select("shard", "base"), 2 * self._shards.count()
        )
        return documents.join(shard_offsets, "shard").selectExpr(
            "doc_id",
            "base + shard_start AS start",
            "shard_end - shard_start AS n_tokens",
            "token_ids",
        )


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    eos_id: int,
    by_word: bool = False,
    layout: StorageLayout = StorageLayout(),
) -> TokenStore:
    """Tokenize all documents, append ``eos_id`` to each, and write a new store at ``path``.

    ``tokenizer_file`` is a ``tokenizers`` library file on the machine that submits the job.
    ``by_word`` encodes each distinct word once instead of encoding full texts, which is much faster.
    It requires a tokenizer that drops whitespace and splits off punctuation; others are rejected.

    A null or empty text is encoded as just ``eos_id``. Every row is stored: null ids sort first,
    and rows that share an id are ordered by text.
    """
    spark = documents.sparkSession
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if by_word and not _supports_word_level_encoding(tokenizer):
        raise ValueError(
            f"{tokenizer_file} does not split at white space and punctuation"
        )
    # Each worker deserializes a broadcast only once, so the word cache is reused across its tasks.
    broadcast_state = spark.sparkContext.broadcast(
        (tokenizer, WordTokenCache(MEMO_BYTES))
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        (encoder, cache), n_written = broadcast_state.value, 0
        for batch in split_batches(batches, SLICE_BYTES):
            texts = batch["text"]
            ids = (
                _encode_by_word(encoder, texts, cache)
                if by_word
                else _encode(encoder, texts)
            )
            lengths = ids.value_lengths().to_numpy()
            stream = np.insert(ids.flatten().to_numpy(), np.cumsum(lengths), eos_id)
            offsets = lengths_to_offsets(lengths + 1)
            yield pa.record_batch(
                {
                    "shard": np.full(len(batch), TaskContext.get().partitionId()),
                    "doc_id": batch["doc_id"],
                    "shard_start": n_written + offsets[:-1],
                    "shard_end": n_written + offsets[1:],
                    "token_ids": pa.ListArray.from_arrays(offsets, stream),
                }
            )
            n_written += offsets[-1]
            release_memory()

    shards = select_id_and_text(documents.repartitionByRange("doc_id"))
    encoded = shards.sortWithinPartitions("doc_id", "text").mapInArrow(
        encode_shard, _DOCUMENT_SCHEMA
    )
    encoded.write.options(**layout.options()).parquet(f"{path}/documents")

    stored = spark.read.schema(_DOCUMENT_SCHEMA).parquet(f"{path}/documents")
    shard_sizes = stored.groupBy("shard").agg(F.max("shard_end").alias("n_tokens"))
    base = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_sizes.select("shard", base.alias("base"), "n_tokens").write.parquet(
        f"{path}/shards"
    )
    return TokenStore(spark, path)


def _supports_word_level_encoding(tokenizer: Tokenizer) -> bool:
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    sample = " It's 1.5 o'clock,\tisn't  it?!\r\n\nYes:\f- \vis; (so). mixedCase Éßaÿ, a#b$c%d&e*"
    probe = pa.array([sample, *added_tokens])
    return _encode(tokenizer, probe) == _encode_by_word(
        tokenizer, probe, WordTokenCache(0)
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    chunks = [pa.array([], TOKEN_IDS_TYPE)]
    for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
        batch = _to_string_list(texts.slice(start, _ENCODE_BATCH_SIZE))
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        chunks.append(
            pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)
        )
    return pa.concat_arrays(chunks)


def _encode_latin_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words of Latin letters, skipping the splitting step that dominates tokenizer time."""
    joined, tokenize = " ".join(_to_string_list(words)), tokenizer.model.tokenize
    if tokenizer.normalizer is not None:
        joined = tokenizer.normalizer.normalize_str(joined)
    if tokenizer.pre_tokenizer is not None:
        # Byte-level models expect each letter in its byte-level representation.
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        joined = joined.translate(
            {ord(c): pre_tokenize(c)[0][0] for c in set(joined) - {" "}}
        )
    return pa.array(
        ([token.id for token in tokenize(word)] for word in joined.split()),
        TOKEN_IDS_TYPE,
    )


def _to_string_list(texts: pa.Array) -> list[str]:
    return texts.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array, cache: WordTokenCache
) -> pa.ListArray:
    """Encode the words missing from ``cache``, then concatenate each text's per-word token ids."""
    words = split_words(_separate_punctuation(texts))
    ids = cache.ids_of(words.vocabulary, partial(_encode_words, tokenizer))
    return concat_word_token_ids(
        ids.take(words.codes), lengths_to_offsets(words.lengths)
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    is_latin = np.asarray(
        pc.match_substring_regex(words.cast(pa.string()), f"^[{_LATIN_LETTERS}]+$")
    )
    latin_idx = np.flatnonzero(is_latin)
    other_idx = np.flatnonzero(~is_latin)
    ids = [
        _encode_latin_words(tokenizer, words.take(latin_idx)),
        _encode(tokenizer, words.take(other_idx)),
    ]
    return pa.concat_arrays(ids).take(
        np.argsort(np.append(latin_idx, other_idx), kind="stable")
    )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter and punctuation, so "word," and "word" are not both cached."""
    data, offsets = to_binary_buffers(texts)
    punct_idx = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_IS_PUNCTUATION), bool)
    )
    lead_byte, prev_byte = data.take(punct_idx - [[2], [1]], mode="clip")
    # UTF-8 encodes U+00C0 to U+00FF as the byte 0xC3 followed by the code point minus 0x40.
    prev_char = np.where(
        lead_byte == 0xC3, prev_byte + 0x40, np.where(prev_byte < 0x80, prev_byte, 0)
    )
    split_idx = punct_idx[np.isin(prev_char, list(_LATIN_LETTERS.encode("latin-1")))]
    return from_binary_buffers(
        np.insert(data, split_idx, ord(" ")),
        offsets + np.searchsorted(split_idx, offsets),
    )
