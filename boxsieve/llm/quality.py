"""Quality filter based on a text's likelihood under trusted documents versus the whole corpus.

Unigrams and bigrams of words and punctuation runs are hashed into a fixed number of buckets. One
multinomial over the buckets is fitted to the trusted documents and another to all documents, as in
importance resampling (Xie et al., 2023). A document's *score* is its mean log-likelihood ratio per
n-gram. Text resembling the trusted documents scores near 0, and spam scores far lower. There is no
sampling: each document must pass two base rules, on length and repetition, and a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxsieve.llm.copy_weights import compute_text_weights
from boxsieve.llm.words import (
    PUNCTUATION_BYTE_CLASSES,
    count_keys_per_text,
    longest_ngram_keys,
    ngram_keys,
    lengths_to_offsets,
    word_text_indices,
    word_positions,
    split_batches,
    iter_text_slices,
    split_words,
    sanitize_text,
)
from boxsieve.storage import ScratchDir

N_BUCKETS = 1 << 18
PRIOR_COUNT = 10.0
#: In nats. Allows the average n-gram to be about 20% less likely in trusted text than in the corpus.
MIN_SCORE = -0.25

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_METRICS_SCHEMA = ", ".join(
    [*(f"{name} long" for name in _COUNT_COLUMNS), "score double"]
)


def fit_log_ratios(
    documents: DataFrame,
    trusted_ids: DataFrame,
    n_buckets: int = N_BUCKETS,
    prior_count: float = PRIOR_COUNT,
) -> np.ndarray:
    """Return ``log(p_trusted / p_corpus)`` for each bucket, scanning the documents twice.

    In both multinomials, exact duplicates count once and a cluster of near duplicates counts about
    once. Otherwise, heavily duplicated text would score like spam. A text is trusted if any of its
    duplicates is.

    ``trusted_ids`` holds the ``doc_id`` of each trusted document; null, unknown and duplicate ids
    have no effect. ``prior_count`` is added to both a bucket's trusted count and its expected count
    under the corpus distribution, which shrinks low-count buckets toward 0. With no trusted text,
    all log ratios are 0 and only the base rules reject documents.
    """

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_all, n_trusted = np.zeros((2, n_buckets))
        for batch in split_batches(batches):
            buckets, text_indices = _hash_ngrams_to_buckets(batch["text"], n_buckets)
            n_all += np.bincount(
                buckets, np.array(batch["weight"])[text_indices], n_buckets
            )
            n_trusted += np.bincount(
                buckets, np.array(batch["trusted_weight"])[text_indices], n_buckets
            )
        used_buckets = np.flatnonzero(n_all)
        yield pa.record_batch(
            {
                "bucket": used_buckets,
                "n_all": n_all[used_buckets],
                "n_trusted": n_trusted[used_buckets],
            }
        )

    with ScratchDir(documents.sparkSession) as scratch:
        partial_counts = compute_text_weights(
            documents, trusted_ids, scratch
        ).mapInArrow(count_buckets, "bucket long, n_all double, n_trusted double")
        totals = partial_counts.groupBy("bucket").sum("n_all", "n_trusted").toArrow()
    used_buckets, n_all, n_trusted = map(np.array, totals.columns)
    expected = n_all * (n_trusted.sum() / max(n_all.sum(), 1))
    log_ratios = np.zeros(n_buckets)
    log_ratios[used_buckets] = np.log(
        (n_trusted + prior_count) / (expected + prior_count)
    )
    return log_ratios


def assess_quality(
    documents: DataFrame, log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each row, without shuffling or dropping rows.

    * ``n_words``, split on ASCII whitespace, and ``word_chars``, their total length in code points.
    * ``n_symbols``: number of characters from ``SYMBOLS``.
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: number of words covered by a repeated trigram, compared by 64-bit hash.
    * ``score``: mean log-likelihood ratio per n-gram, or 0 for a text with no words.
    * ``base_failed``: the text has fewer than 50 words, or more than half of them are repeated.
    * ``kept``: the base rules pass and the score is at least ``min_score``.
    """
    return documents.withColumns(
        _build_quality_columns(documents, log_ratios, min_score)
    )


def filter_by_quality(
    documents: DataFrame, log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that :func:`assess_quality` marks as ``kept``, without adding columns."""
    return documents.filter(
        _build_quality_columns(documents, log_ratios, min_score)["kept"]
    )


def _build_quality_columns(
    documents: DataFrame, log_ratios: np.ndarray, min_score: float
) -> dict[str, Column]:
    log_ratios_bc = documents.sparkSession.sparkContext.broadcast(log_ratios)

    @F.arrow_udf(_METRICS_SCHEMA)
    def metrics_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_metrics(texts[text_slice], log_ratios_bc.value)
                for text_slice in iter_text_slices(texts)
            ]
        )

    metrics = metrics_udf(sanitize_text())
    base_failed = (metrics["n_words"] < MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
    )
    return {
        **{name: metrics[name] for name in [*_COUNT_COLUMNS, "score"]},
        "base_failed": base_failed,
        "kept": ~base_failed & (metrics["score"] >= min_score),
    }


def _hash_ngrams_to_buckets(
    texts: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of every unigram and bigram."""
    tokens = split_words(texts, PUNCTUATION_BYTE_CLASSES)
    text_indices = word_text_indices(tokens.lengths)
    has_previous = word_positions(tokens.lengths) > 0
    unigrams, bigrams = ngram_keys(tokens.hashes(), 2)
    buckets = np.concatenate([unigrams, bigrams[has_previous]]) % np.uint64(n_buckets)
    return buckets.view(np.int64), np.concatenate(
        [text_indices, text_indices[has_previous]]
    )


def _compute_metrics(texts: pa.Array, log_ratios: np.ndarray) -> pa.StructArray:
    words = split_words(texts)
    window_ends = np.flatnonzero(word_positions(words.lengths) >= REPEAT_WINDOW - 1)
    window_keys = longest_ngram_keys(words.hashes(), REPEAT_WINDOW)
    is_repeated_window = (
        count_keys_per_text(
            window_keys[window_ends], word_text_indices(words.lengths)[window_ends]
        )
        > 1
    )
    is_repeated_word = np.zeros(len(window_keys), bool)
    is_repeated_word[
        window_ends[is_repeated_window, None] - np.arange(REPEAT_WINDOW)
    ] = True

    n_spaces = np.diff(words.offsets) - _sum_per_text(
        words.ends - words.starts, words.lengths
    )
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    buckets, text_indices = _hash_ngrams_to_buckets(texts, len(log_ratios))
    n_ngrams = np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
    metrics = {
        "n_words": words.lengths,
        "word_chars": np.diff(words.code_points_before(words.offsets)) - n_spaces,
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts
        ],
        "n_dup_lines": [_count_repeated_lines(text) for text in raw_texts],
        "n_repeat_words": _sum_per_text(is_repeated_word, words.lengths),
        "score": np.bincount(text_indices, log_ratios[buckets], len(texts)) / n_ngrams,
    }
    return pa.record_batch(metrics).to_struct_array()


def _sum_per_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
