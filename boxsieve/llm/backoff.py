"""Language-model scoring with stupid backoff (Brants et al., 2007), implemented as a join.

The model is a hash-partitioned count table of the corpus's word n-grams. Each document's n-grams
are joined to it, and the log scores of its words are summed::

    S(w | h) = count(h w) / count(h)        if count(h w) > 0
             = penalty * S(w | h without its first word)    otherwise
    S(w)     = count(w) / N, or penalty / (N + 1) for an unknown word

``N`` is the number of words in the corpus. Tokenization splits on ASCII whitespace and preserves
case. The first words of a document use a shorter history without incurring a penalty.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsieve.llm.count_tables import Block, CountTable, Ngrams, write_blocks
from boxsieve.llm.words import (
    count_keys_per_text,
    ngram_keys,
    word_text_indices,
    word_positions,
)
from boxsieve.storage import ScratchDir, shuffle_cleanup, materialize

NGRAM_ORDER = 3
BACKOFF_PENALTY = 0.4

_SCORE_SUMS_SCHEMA = (
    "doc_id long, n_words long, n_unknown long, n_backoffs long, log10_score double"
)


@dataclass(frozen=True)
class BackoffModel:
    """A corpus's counts of n-grams of up to ``order`` words, and its total word count."""

    counts: CountTable
    order: int
    n_words: int


def fit_model(
    corpus: DataFrame, order: int = NGRAM_ORDER, min_count: int = 1
) -> BackoffModel:
    """Count the n-grams of a corpus and write the count table to shared storage.

    N-grams that occur fewer than ``min_count`` times are pruned. All rows are counted, including
    duplicates and rows with a null id. An empty corpus yields a model where every word is unknown.
    """
    spark = corpus.sparkSession
    with ScratchDir(spark) as scratch, shuffle_cleanup(spark):
        ngrams = Ngrams(
            write_blocks(corpus, scratch), partial(_extract_ngrams, order=order), order
        )
        return BackoffModel(ngrams.count(min_count), order, ngrams.n_words)


def score_documents(
    documents: DataFrame, model: BackoffModel, penalty: float = BACKOFF_PENALTY
) -> DataFrame:
    """Score documents with a model fitted on another corpus.

    Returns one row per input row, including duplicates and null ids: ``doc_id``, ``n_words``,
    ``n_unknown`` (out-of-vocabulary words), ``n_backoffs`` (steps to a shorter history),
    ``log10_score`` and ``perplexity``, which is ``10 ** (-log10_score / n_words)``. A document
    with no words has a score of 0 and a null perplexity.
    """
    return _score(documents, model.order, penalty, model)


def score_leave_one_out(
    documents: DataFrame, order: int = NGRAM_ORDER, penalty: float = BACKOFF_PENALTY
) -> DataFrame:
    """Like :func:`score_documents`, but score each document with a model of all the others.

    A single count table suffices because each document's own counts are subtracted after the join.
    N-grams that occur only once therefore have no effect and are pruned. Duplicate rows count as
    separate documents, so they inflate each other's scores.
    """
    return _score(documents, order, penalty, None)


def _score(
    documents: DataFrame, order: int, penalty: float, model: BackoffModel | None
) -> DataFrame:
    spark = documents.sparkSession
    with ScratchDir(spark) as scratch, shuffle_cleanup(spark):
        ngrams = Ngrams(
            write_blocks(documents, scratch),
            partial(_extract_ngrams, order=order),
            order,
        )
        count_table, total = (
            (model.counts, model.n_words) if model else (None, ngrams.n_words)
        )
        score_block = partial(
            _sum_scores, order=order, total=total, penalty=penalty, own=not model
        )
        scores_df = ngrams.map_with_counts(
            count_table, score_block, _SCORE_SUMS_SCHEMA, scratch
        )
        perplexity = F.pow(10.0, -F.try_divide("log10_score", "n_words"))
        return materialize(scores_df.withColumn("perplexity", perplexity))


def _extract_ngrams(block: Block, order: int) -> np.ndarray:
    """Return a block's n-gram keys: all unigrams, then all bigrams, and so on."""
    positions = word_positions(block.lengths)
    keys_by_history = enumerate(ngram_keys(block.hashes, order))
    return np.concatenate(
        [keys[positions >= history_len] for history_len, keys in keys_by_history]
    )


def _sum_scores(
    block: Block, counts: np.ndarray, order: int, total: int, penalty: float, own: bool
) -> pa.Table:
    """Score each word by its longest known n-gram and sum the log scores per document.

    ``counts`` is aligned with the output of :func:`_extract_ngrams`. If ``own`` is true, the counts
    include the block's documents, so each document's own contribution is subtracted.
    """
    doc_indices = word_text_indices(block.lengths)
    positions = word_positions(block.lengths)
    history_counts = (total - own * block.lengths)[doc_indices]
    scores = penalty / (history_counts + 1)
    longest_history = np.full(len(doc_indices), -1)
    for history_len, keys in enumerate(ngram_keys(block.hashes, order)):
        word_indices = np.flatnonzero(positions >= history_len)
        ngram_counts = np.zeros(len(doc_indices), np.int64)
        ngram_counts[word_indices], counts = (
            counts[: len(word_indices)],
            counts[len(word_indices) :],
        )
        if own:
            known = np.flatnonzero(ngram_counts)
            ngram_counts[known] -= count_keys_per_text(keys[known], doc_indices[known])
        known = np.flatnonzero((ngram_counts > 0) & (history_counts > 0))
        scores[known] = ngram_counts[known] / history_counts[known]
        longest_history[known] = history_len
        history_counts = np.roll(ngram_counts, 1)
    backoffs = np.minimum(positions, order - 1) - np.maximum(longest_history, 0)

    def sum_per_document(values: np.ndarray, dtype: type) -> np.ndarray:
        return np.bincount(doc_indices, values, len(block.lengths)).astype(dtype)

    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": block.lengths,
            "n_unknown": sum_per_document(longest_history < 0, np.int64),
            "n_backoffs": sum_per_document(backoffs, np.int64),
            "log10_score": sum_per_document(
                np.log10(scores) + backoffs * np.log10(penalty), float
            ),
        }
    )
