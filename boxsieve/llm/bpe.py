"""Byte-level BPE by dynamic programming over prefixes, with exact incremental edits and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: encoded on its own, it yields the same two tokens. So of all tokens that end at a
given byte, exactly one is compatible with the encoding of the preceding bytes: the *last token* of
that prefix. A text's *prefix table* stores the last token for each byte. It is filled left to right
in linear time, and backtracking through it gives the encoding. An edit invalidates only the
entries next to it.

A text is first pre-tokenized into *pieces* by a regex, and each piece is encoded independently.
The token ids match those of the tiktoken library without special tokens.
"""

from __future__ import annotations

import base64
import math
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from os.path import commonprefix
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxsieve.llm.lexicon import WordTokenCache, concat_word_token_ids
from boxsieve.llm.unicode_tables import make_splitter, too_new_characters
from boxsieve.llm.words import (
    from_binary_buffers,
    to_binary_buffers,
    lengths_to_offsets,
    runs,
    iter_text_slices,
    sanitize_text,
)

#: Standard byte-level pre-tokenization regex: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: Maximum size, in bytes, of each worker's cache of token ids by piece.
MEMO_BYTES = 32 << 20
#: Slots in each worker's token-pair compatibility cache. A prime spreads the pairs evenly.
MEMO_PAIRS = 1_048_573
#: Approximate batch size, in token ids or bytes of text.
BATCH_IDS = 1 << 20

_NO_TOKEN = -1
#: ``SPLIT_PATTERN`` never matches or looks ahead across the boundary between these two characters.
_WORD_BOUNDARY_PATTERN = r"\S\s"


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which double as token ids, and the pre-tokenization regex."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN
    #: Characters that the pattern must treat as unassigned code points.
    unassigned: str = field(default_factory=too_new_characters, repr=False)

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line.

        The file only needs to exist on the driver.
        """
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def by_id(self) -> pa.Array:
        """Return the token bytes indexed by token id, with nulls for unused ids."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column without a shuffle. Null text yields an empty array."""
    get_coder = _make_worker_coder_getter(documents, vocabulary)

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                get_coder().encode(texts[chunk])
                for chunk in iter_text_slices(texts, BATCH_IDS)
            )

    return documents.withColumn("token_ids", encode_udf(sanitize_text()))


def encode_verified(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like :func:`encode`, but also add ``round_trips``: whether the ids decode back to the text.

    Decoding runs in the same UDF as encoding, which uses far less memory than a separate
    :func:`decode`. Null text is treated as empty.
    """
    get_coder = _make_worker_coder_getter(documents, vocabulary)
    tokens = vocabulary.by_id()

    @F.arrow_udf("token_ids array<int>, round_trips boolean")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_slices(batch, BATCH_IDS)
        ):
            ids = get_coder().encode(texts)
            round_trips = pc.equal(_decode_ids(ids, tokens), texts.cast(pa.binary()))
            yield pa.record_batch(
                {"token_ids": ids, "round_trips": round_trips}
            ).to_struct_array()

    result_col = round_trip_udf(sanitize_text())
    return documents.withColumns(
        {name: result_col[name] for name in ("token_ids", "round_trips")}
    )


def with_prefix_tables(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``last_tokens``, each text's prefix table, which :func:`edit` updates incrementally."""
    return _with_token_ids(
        documents, "last_tokens", vocabulary, PrefixCoder.table, sanitize_text()
    )


def edit(documents: DataFrame, vocabulary: Vocabulary, new_text: Column) -> DataFrame:
    """Replace ``text`` with ``new_text``, and update ``last_tokens`` and ``token_ids`` to match.

    Only the pieces between the first and last change are re-encoded; for an append such as
    ``concat(text, more)``, that is the last piece plus the appended text. With ``SPLIT_PATTERN``,
    only the surrounding words are re-split, and the rest is just compared and copied. Any other
    pattern may have unbounded lookahead, so both texts are split in full. A prefix table that is
    null or has the wrong length is rebuilt.
    """
    new_text = F.coalesce(F.make_valid_utf8(new_text), F.lit(""))
    columns = new_text, sanitize_text(), F.col("last_tokens")
    edited_df = _with_token_ids(
        documents, "last_tokens", vocabulary, PrefixCoder.table, *columns
    )
    edited_df = edited_df.withColumn("text", new_text)
    return _with_token_ids(
        edited_df, "token_ids", vocabulary, PrefixCoder.read_back, F.col("last_tokens")
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``. A null array is empty; an unknown id raises."""
    tokens = vocabulary.by_id()

    @F.arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        chunks = runs(np.cumsum(_get_list_lengths(ids)) // BATCH_IDS)
        return pa.concat_arrays([_decode_ids(ids[chunk], tokens) for chunk in chunks])

    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def _get_list_lengths(ids: pa.ListArray) -> np.ndarray:
    return ids.value_lengths().fill_null(0).to_numpy()


def _decode_ids(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    token_bytes = tokens.take(ids.flatten())
    if token_bytes.null_count:
        raise ValueError("a token id is null or not in the vocabulary")
    data, offsets = to_binary_buffers(token_bytes)
    return from_binary_buffers(
        data, offsets[lengths_to_offsets(_get_list_lengths(ids))]
    )


def _make_worker_coder_getter(
    df: DataFrame, vocabulary: Vocabulary
) -> Callable[[], PrefixCoder]:
    """Return a function that lazily creates one :class:`PrefixCoder` per worker.

    A worker deserializes a broadcast only once, so the coder's caches are reused across tasks.
    """
    broadcast_state = df.sparkSession.sparkContext.broadcast((vocabulary, []))

    def get_coder() -> PrefixCoder:
        worker_vocabulary, coder_cache = broadcast_state.value
        if not coder_cache:
            coder_cache.append(PrefixCoder(worker_vocabulary))
        return coder_cache[0]

    return get_coder


def _with_token_ids(
    df: DataFrame, name: str, vocabulary: Vocabulary, method: Callable, *columns: Column
) -> DataFrame:
    """Add a token id column by applying a :class:`PrefixCoder` method to each row's ``columns``."""
    get_coder = _make_worker_coder_getter(df, vocabulary)

    @F.arrow_udf("array<int>")
    def apply_method_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids, offsets = array("i"), [0]
            for n_processed, row in enumerate(batch, 1):
                ids += method(get_coder(), *row.as_py().values())
                offsets.append(len(ids))
                if len(ids) >= BATCH_IDS or n_processed == len(batch):
                    yield pa.ListArray.from_arrays(
                        offsets, np.frombuffer(ids, np.int32)
                    )
                    ids, offsets = array("i"), [0]

    return df.withColumn(name, apply_method_udf(F.struct(*columns)))


def _to_list_array(rows: Iterable[array]) -> pa.ListArray:
    ids, offsets = array("i"), array("i", [0])
    for row in rows:
        ids += row
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(
        np.array(offsets, np.int32), np.array(ids, np.int32)
    )


def _common_prefix_suffix_lengths(text: str, other: str) -> tuple[int, int]:
    """Return the common prefix and suffix lengths in characters, trimmed to word boundaries."""
    min_len = min(len(text), len(other))
    prefix_len = bisect_left(
        range(1, min_len + 1), True, key=lambda k: not other.startswith(text[:k])
    )
    lengths = range(1, min_len - prefix_len + 1)
    suffix_len = bisect_left(lengths, True, key=lambda k: not other.endswith(text[-k:]))
    prefix_match = regex.search(
        _WORD_BOUNDARY_PATTERN, text, regex.REVERSE, endpos=prefix_len
    )
    suffix_match = regex.search(
        _WORD_BOUNDARY_PATTERN, text, pos=len(text) - suffix_len
    )
    return prefix_match.start() + 1 if prefix_match else 0, (
        len(text) - suffix_match.start() - 1 if suffix_match else 0
    )


class PrefixCoder:
    """Per-worker encoder that builds and reads prefix tables. Stores bytes as Latin-1 strings."""

    def __init__(self, vocabulary: Vocabulary):
        self._split = make_splitter(vocabulary.pattern, vocabulary.unassigned)
        self._has_seams = vocabulary.pattern == SPLIT_PATTERN
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in vocabulary.ranks.items()
        }
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._longest = max(map(len, self._ranks))
        self._finder = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._finder.add_word(token, (rank, len(token)))
        self._finder.make_automaton()
        self._merges: dict[int, list[tuple[str, str, float]]] = {}
        self._verdicts = array("q", [0]) * MEMO_PAIRS
        self._lexicon = WordTokenCache(MEMO_BYTES)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a non-empty array of non-null texts, encoding each distinct piece only once."""
        pieces_by_text = [
            pa.array(self._split(text), pa.binary()) for text in texts.to_pylist()
        ]
        pieces = pa.concat_arrays(pieces_by_text).dictionary_encode()
        ids = self._lexicon.ids_of(pieces.dictionary, self._encode_pieces)
        return concat_word_token_ids(
            ids.take(pieces.indices), lengths_to_offsets(list(map(len, pieces_by_text)))
        )

    def table(
        self, text: str, old_text: str = "", old_table: Sequence[int] | None = None
    ) -> array:
        """Return the prefix table of ``text``, reusing the still-valid entries of ``old_table``."""
        if not old_table or len(old_table) != len(old_text.encode()):
            old_text, old_table = "", []
        prefix_len, suffix_len = (
            _common_prefix_suffix_lengths(text, old_text) if self._has_seams else (0, 0)
        )
        new_span, old_span = (
            s[prefix_len : len(s) - suffix_len] for s in (text, old_text)
        )
        table = array("i", old_table)
        start = len(text[:prefix_len].encode())
        changed = slice(start, start + len(old_span.encode()))
        table[changed] = self._revised_table(new_span, old_span, table[changed])
        return table

    def read_back(self, table: Sequence[int]) -> array:
        """Recover the token ids by backtracking from the end of a prefix table."""
        ids, end = array("i"), len(table)
        while end:
            ids.append(token := table[end - 1])
            end -= len(self._tokens[token])
        return ids[::-1]

    def _revised_table(self, text: str, old_text: str, old_table: array) -> array:
        """Split both texts and recompute the entries from the first changed piece to the last."""
        pieces = self._split(text)
        old_pieces = self._split(old_text)
        prefix = commonprefix([pieces, old_pieces])
        suffix = commonprefix(
            [pieces[len(prefix) :][::-1], old_pieces[len(prefix) :][::-1]]
        )
        table = array("i", old_table[: len("".join(prefix).encode())])
        old_piece = "".join(old_pieces[len(prefix) : len(prefix) + 1])
        for piece in pieces[len(prefix) : len(pieces) - len(suffix)]:
            n_common_bytes = len(commonprefix([piece, old_piece]).encode())
            table.extend(
                self._piece_table(
                    piece, old_table[len(table) : len(table) + n_common_bytes][:-1]
                )
            )
            old_piece = ""
        table.extend(old_table[len(old_table) - len("".join(suffix).encode()) :])
        return table

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        piece_strings = pieces.cast(pa.string()).to_numpy(zero_copy_only=False)
        return _to_list_array(
            map(self.read_back, map(self._piece_table, piece_strings))
        )

    def _piece_table(self, piece: str, known_entries: Sequence[int] = ()) -> list[int]:
        """Build the prefix table of one piece, resuming after any leading ``known_entries``."""
        data = piece.encode().decode("latin-1")
        is_compatible = self._fits
        last_tokens = [_NO_TOKEN, *known_entries]
        next_pos = len(known_entries)
        for end, (token, length) in self._finder.iter(
            data, max(0, next_pos - self._longest)
        ):
            if end == next_pos and is_compatible(last_tokens[-length], token):
                last_tokens.append(token)
                next_pos += 1
        # A piece that is itself a token encodes to that token, even if no merges produce it.
        last_tokens[-1] = self._ranks.get(data, last_tokens[-1])
        return last_tokens[1:]

    def _fits(self, prev_token: int, token: int) -> bool:
        """Memoize :meth:`_stay_apart` in a direct-mapped cache, where a negated key means False."""
        key = (prev_token + 2) << 31 | token
        slot = key % len(self._verdicts)
        cached = self._verdicts[slot]
        if cached != key and cached != -key:
            cached = self._verdicts[slot] = (
                key if self._stay_apart(prev_token, token) else -key
            )
        return cached > 0

    def _trace_merges(self, token: int) -> list[tuple[str, str, float]]:
        """Return ``(first part, last part, next merge rank)`` for each merge step of a token."""
        if token in self._merges:
            return self._merges[token]
        parts = list(self._tokens[token])
        steps = self._merges.setdefault(token, [])
        while True:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            min_rank = min(ranks, default=math.inf)
            steps.append((parts[0], parts[-1], min_rank))
            if min_rank == math.inf:
                return steps
            index = ranks.index(min_rank)
            parts[index : index + 2] = [self._tokens[min_rank]]

    def _stay_apart(self, prev_token: int, token: int) -> bool:
        """Return whether the bytes of ``token`` still merge into it when after ``prev_token``."""
        right_steps = self._trace_merges(token)
        is_reachable = right_steps[-1][0] == self._tokens[token]
        if prev_token == _NO_TOKEN or not is_reachable:
            return is_reachable
        left_steps = self._trace_merges(prev_token)
        i = 0
        j = 0
        while True:
            (_, left_end, left_rank), (right_start, _, right_rank) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_rank = self._ranks.get(left_end + right_start, math.inf)
            # The lowest rank merges first; ties go to the leftmost pair.
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)
