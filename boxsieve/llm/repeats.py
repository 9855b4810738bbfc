"""Exact detection of passages repeated across documents, using a sparse suffix array.

A *window* is ``min_words`` consecutive words, split on ASCII whitespace. It is *repeated* if
another document contains the same word sequence.

1. Each window selects its *minimizer*: the position of its smallest n-gram hash. Identical windows
   select the same position, and adjacent windows usually do too, so only about one suffix in
   twenty is retained.
2. Retained suffixes are keyed by their *head*, the leading n-gram shared by all windows that
   selected them. Heads that occur in only one document are dropped before any text is shuffled.
3. The suffixes of each head are sorted and adjacent ones compared, once forward and once backward.
   This gives the match length in both directions, which identifies the repeated windows.
4. Overlapping repeated windows are merged into passages.

To handle skew, a hot head is salted into several *parts*. Each part resolves the windows that also
occur in a smaller id within that part, and only the first occurrence of each window is compared
across parts, by fingerprint. The result is unchanged, and no task processes an entire hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxsieve.llm.documents import select_id_and_text
from boxsieve.llm.words import (
    TokenizedTexts,
    longest_ngram_keys,
    lengths_to_offsets,
    word_text_indices,
    word_positions,
    mark_run_starts,
    split_batches,
    split_words,
    sanitize_text,
)
from boxsieve.skew import with_group_totals
from boxsieve.storage import ScratchDir, shuffle_cleanup, materialize

MIN_WORDS = 50
#: Target number of suffixes sorted together in one part.
PART_SUFFIXES = 2048

_MINIMIZER_SCHEMA = "doc_id long, head long"
_SUFFIX_SCHEMA = """head long, n_parts long, doc_id long, digest long, start_word long, start long,
    n_left long, context binary"""
_MATCH_SCHEMA = """doc_id long, digest long, start_word long, end_word long, start long, end long,
    other_doc_id long, fingerprint long"""


@dataclass(frozen=True)
class _WindowSpec:
    """The window size and the lengths derived from it, all in words."""

    window: int

    @property
    def head(self) -> int:
        return max(self.window // 5, 1)

    @property
    def n_choices(self) -> int:
        """The number of candidate minimizer positions in a window."""
        return self.window - self.head + 1


def find_repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return passages of at least ``min_words`` words that occur in more than one document.

    Each row is a maximal span of overlapping or adjacent repeated windows with the same ``is_copy``
    value: true if they also occur in a smaller id, false for the first occurrence. The columns are
    ``doc_id``, ``is_copy``, ``start_word``, ``n_words``, ``start`` and ``end`` (code points, end
    exclusive) and ``other_doc_id``, a document sharing some of the windows (a smaller id for a copy).

    Documents with no repeated passage produce no rows. Repeats within one id are ignored, so
    duplicate rows do not affect the result, and distinct texts with the same id are reported
    separately. Rows with a null id are ignored.
    """
    return _find_passages_with_digest(documents, min_words).drop("digest")


def _find_passages_with_digest(documents: DataFrame, min_words: int) -> DataFrame:
    """Return the repeated passages, each with the ``digest`` of the text its offsets refer to."""
    spark = documents.sparkSession
    shape = _WindowSpec(min_words)
    texts = select_id_and_text(documents).dropna()
    with ScratchDir(spark) as scratch, shuffle_cleanup(spark):
        minimizers = scratch.write(
            texts.mapInArrow(
                partial(_extract_minimizers, shape=shape), _MINIMIZER_SCHEMA
            )
        )
        texts = texts.withColumn("digest", F.xxhash64("text"))
        suffixes = texts.join(
            scratch.write(_find_shared_minimizers(minimizers)), "doc_id"
        ).mapInArrow(partial(_extract_suffixes, shape=shape), _SUFFIX_SCHEMA)
        suffixes = suffixes.withColumn(
            "part", F.pmod(F.xxhash64("doc_id", "start"), "n_parts")
        )
        partitioned = suffixes.repartition("head", "part").sortWithinPartitions(
            "head", "part", "doc_id"
        )
        matches = scratch.write(
            partitioned.mapInArrow(partial(_match_parts, shape=shape), _MATCH_SCHEMA)
        )
        return materialize(_merge_windows(_resolve_cross_part_matches(matches)))


def remove_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove each repeated passage from every document except the one with the smallest id.

    No rows are dropped. Rows that share an id only lose the passages found in their own text.
    """
    copies = _find_passages_with_digest(documents, min_words).filter("is_copy")
    spans = copies.groupBy("doc_id", "digest").agg(
        F.array_sort(F.collect_list("start")).alias("starts"),
        F.array_sort(F.collect_list("end")).alias("ends"),
    )
    text = sanitize_text()
    kept_segments = F.zip_with(
        F.array_prepend(spans["ends"], 0),
        F.array_append(spans["starts"], F.length(text)),
        lambda start, end: text.substr(
            (start + 1).cast("int"), (end - start).cast("int")
        ),
    )
    is_unchanged = spans["doc_id"].isNull()
    deduped_text = F.when(is_unchanged, documents["text"]).otherwise(
        F.array_join(kept_segments, "")
    )
    join_condition = (documents["doc_id"] == spans["doc_id"]) & (
        F.xxhash64(text) == spans["digest"]
    )
    joined = documents.join(spans, join_condition, "left")
    return joined.withColumn("text", deduped_text).drop(
        *(spans[name] for name in spans.columns)
    )


def _find_shared_minimizers(minimizers: DataFrame) -> DataFrame:
    """Collect each document's heads that also occur in another document, with their part counts."""
    is_shared = F.min("doc_id") != F.max("doc_id")
    n_parts = F.when(is_shared, F.ceil(F.count("*") / PART_SUFFIXES))
    shared = with_group_totals(
        minimizers, ["head"], ["doc_id"], n_parts=n_parts
    ).dropna()
    return shared.groupBy("doc_id").agg(
        F.collect_set(F.struct("head", "n_parts")).alias("shared")
    )


def _resolve_cross_part_matches(matches: DataFrame) -> DataFrame:
    """Match unresolved windows across parts, and return all that occur in multiple documents."""
    id_bounds = {"first_id": F.min("doc_id"), "last_id": F.max("other_doc_id")}
    resolved = with_group_totals(
        matches, ["fingerprint"], ["doc_id", "start"], **id_bounds
    )
    resolved = resolved.withColumn(
        "other_doc_id", F.expr("if(first_id < doc_id, first_id, last_id)")
    )
    resolved = resolved.filter("other_doc_id != doc_id").select(matches.columns)
    return matches.filter("fingerprint IS NULL").union(resolved)


def _merge_windows(matches: DataFrame) -> DataFrame:
    by_position = Window.partitionBy("doc_id", "digest", "is_copy").orderBy(
        "start_word", "end_word"
    )
    prev_max_end = F.max("end_word").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = (
        matches.withColumn("is_copy", F.col("other_doc_id") < F.col("doc_id"))
        .withColumn("follows_gap", F.col("start_word") > prev_max_end)
        .withColumn("passage", F.count_if("follows_gap").over(by_position))
    )
    passages = numbered.groupBy("doc_id", "digest", "is_copy", "passage").agg(
        F.min("start_word").alias("start_word"),
        (F.max("end_word") - F.min("start_word")).alias("n_words"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("other_doc_id").alias("other_doc_id"),
    )
    return passages.drop("passage")


@dataclass(frozen=True)
class _Minimisers:
    """The minimizers of a batch of texts. Positions are word indices across the whole batch."""

    owner: np.ndarray
    head: np.ndarray
    place: np.ndarray
    first_window: (
        np.ndarray
    )  # start position of the first window that selected the minimizer
    last_window: np.ndarray

    @classmethod
    def find(cls, words: TokenizedTexts, shape: _WindowSpec) -> _Minimisers:
        hashes = np.roll(longest_ngram_keys(words.hashes(), shape.head), 1 - shape.head)
        # Pack the position into the low bits so that ties go to the leftmost hash.
        min_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, shape.n_choices - width):
            min_keys = np.minimum(min_keys, np.roll(min_keys, -step))
            width = width + step
        windows = np.flatnonzero(word_positions(words.lengths) >= shape.window - 1) - (
            shape.window - 1
        )
        selected = (min_keys[windows] << 32 >> 32).view(np.int64)
        is_first = mark_run_starts(selected)
        positions = selected[is_first]
        text_indices = word_text_indices(words.lengths)[positions]
        is_last = np.roll(is_first, -1)
        return cls(
            text_indices,
            hashes[positions].view(np.int64),
            positions,
            windows[is_first],
            windows[is_last],
        )


def _extract_minimizers(
    batches: Iterator[pa.RecordBatch], shape: _WindowSpec
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        minimizers = _Minimisers.find(split_words(batch["text"]), shape)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"].take(minimizers.owner), "head": minimizers.head}
        )


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], shape: _WindowSpec
) -> Iterator[pa.RecordBatch]:
    """Yield each suffix of a shared head with its *context*, the text spanning all its windows."""
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        minimizers = _Minimisers.find(words, shape)
        heads, n_parts = map(
            np.array, batch["shared"].flatten().sort(by="head").flatten()
        )
        head_indices = np.searchsorted(heads[:-1], minimizers.head)
        starts = words.starts[minimizers.first_window]
        ends = words.ends[minimizers.last_window + shape.window - 1]
        text_start, context_start = words.code_points_before(
            np.stack([words.offsets[minimizers.owner], starts])
        )
        suffixes = pa.record_batch(
            {
                "head": minimizers.head,
                "n_parts": n_parts[head_indices],
                "doc_id": batch["doc_id"].take(minimizers.owner),
                "digest": batch["digest"].take(minimizers.owner),
                "start_word": minimizers.first_window
                - lengths_to_offsets(words.lengths)[minimizers.owner],
                "start": context_start - text_start,
                "n_left": minimizers.place - minimizers.first_window,
            }
        )
        data, shared_rows = words.data.tobytes(), np.flatnonzero(
            heads[head_indices] == minimizers.head
        )
        for chunk in np.array_split(shared_rows, len(shared_rows) // PART_SUFFIXES + 1):
            contexts = [
                data[start:end] for start, end in zip(starts[chunk], ends[chunk])
            ]
            yield suffixes.take(chunk).append_column(
                "context", pa.array(contexts, pa.binary())
            )


def _match_parts(
    batches: Iterator[pa.RecordBatch], shape: _WindowSpec
) -> Iterator[pa.RecordBatch]:
    """Match suffixes batch by batch, buffering the last part as it may continue in the next batch."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        last_start = np.flatnonzero(_find_part_starts(rows))[-1]
        buffered = [rows[last_start:]]
        if last_start:
            yield _match_suffixes(rows[:last_start], shape)
    yield from (_match_suffixes(rows, shape) for rows in buffered)


def _find_part_starts(suffixes: pa.RecordBatch) -> np.ndarray:
    return mark_run_starts(suffixes["head"].to_numpy(), suffixes["part"].to_numpy())


class _SortedSuffixes:
    """The sort ranks and longest common prefix (LCP) array of rows of words."""

    def __init__(self, parts: np.ndarray, words: np.ndarray):
        rows = np.column_stack([parts, words]).astype(np.int32, order="C")
        order = np.argsort(rows.view(f"V{rows[0].nbytes}").ravel())
        self._rank = np.argsort(order)
        equals_prev = rows[order[1:]] == rows[order[:-1]]
        self._common = np.append(
            -1, np.logical_and.accumulate(equals_prev, axis=1).sum(axis=1) - 1
        )

    def classes(self, n_words: int) -> np.ndarray:
        """Return a group id per row, shared by rows with the same part and first ``n_words`` words."""
        return np.cumsum(self._common < n_words)[self._rank]


def _match_suffixes(suffixes: pa.RecordBatch, shape: _WindowSpec) -> pa.RecordBatch:
    """Find the min and max doc id of each window. Expects complete parts, sorted by ``doc_id``.

    The 2D arrays have one row per suffix and one column per window that could have selected it.
    """
    words = split_words(suffixes["context"])
    doc_id = suffixes["doc_id"].to_numpy()
    bounds = lengths_to_offsets(words.lengths)
    positions = (bounds[:-1] + suffixes["n_left"].to_numpy())[:, None]
    window_starts = positions - np.arange(shape.n_choices)[::-1]
    in_bounds = (bounds[:-1, None] <= window_starts) & (
        window_starts + shape.window <= bounds[1:, None]
    )

    # Words outside a context never belong to one of its windows, so their values do not matter.
    parts = np.cumsum(_find_part_starts(suffixes))
    right = _SortedSuffixes(
        parts, words.codes.take(positions + np.arange(shape.window), mode="clip")
    )
    left = _SortedSuffixes(
        parts, words.codes.take(positions - np.arange(shape.n_choices), mode="clip")
    )
    min_id, max_id = np.zeros((2, *in_bounds.shape), np.int64)
    for column, n_left in enumerate(reversed(range(shape.n_choices))):
        rows = np.flatnonzero(in_bounds[:, column])
        match_keys = (
            left.classes(n_left + 1) << 32 | right.classes(shape.window - n_left)
        )[rows]
        order = np.argsort(match_keys, kind="stable")
        rows = rows[order]
        is_group_start = mark_run_starts(match_keys[order])
        group = np.cumsum(is_group_start) - 1
        min_id[rows, column] = doc_id[rows[is_group_start]][group]
        max_id[rows, column] = doc_id[rows[np.roll(is_group_start, -1)]][group]

    # First occurrences in a salted head stay unresolved, one row per window. The rest merge into runs.
    is_copy = min_id < doc_id[:, None]
    other_id = np.where(is_copy, min_id, max_id)
    unresolved = in_bounds & ~is_copy & (suffixes["n_parts"].to_numpy() > 1)[:, None]
    repeated = (min_id != max_id) & ~unresolved
    in_same_run = np.pad(
        repeated[:, 1:] & repeated[:, :-1] & (np.diff(other_id) == 0), [(0, 0), (1, 1)]
    )
    is_start = (repeated | unresolved) & ~in_same_run[:, :-1]
    is_end = (repeated | unresolved) & ~in_same_run[:, 1:]
    row = np.nonzero(is_start)[0]
    start_word = window_starts[is_start]
    end_word = window_starts[is_end] + shape.window
    context_start, start, end = words.code_points_before(
        np.stack(
            [words.offsets[row], words.starts[start_word], words.ends[end_word - 1]]
        )
    )
    word_shift = (suffixes["start_word"].to_numpy() - bounds[:-1])[row]
    char_shift = suffixes["start"].to_numpy()[row] - context_start
    return pa.record_batch(
        {
            "doc_id": doc_id[row],
            "digest": suffixes["digest"].take(row),
            "start_word": start_word + word_shift,
            "end_word": end_word + word_shift,
            "start": start + char_shift,
            "end": end + char_shift,
            "other_doc_id": other_id[is_start],
            "fingerprint": _hash_windows(words, end_word, unresolved[is_start], shape),
        }
    )


def _hash_windows(
    words: TokenizedTexts, ends: np.ndarray, needs_hash: np.ndarray, shape: _WindowSpec
) -> pa.Array:
    """Hash the windows ending at ``ends`` (exclusive), with null where ``needs_hash`` is false."""
    if not needs_hash.any():
        return pa.nulls(len(ends), pa.int64())
    keys = longest_ngram_keys(words.hashes(), shape.window)
    return pa.array(keys[ends - 1].view(np.int64), mask=~needs_hash)
