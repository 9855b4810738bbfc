"""Test Stupid Backoff scores against a pure-Python reference implementation."""

from __future__ import annotations

import math
from collections import Counter
from operator import attrgetter

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boxsieve.llm import backoff, count_tables, packing, queries, waves
from boxsieve.storage import ScratchDir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    table_rows,
    words_of,
)


def count(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(zip(*(words[i:] for i in range(n))))
    return counts


def score(text, counts, order, own=Counter()):
    words = words_of(text)
    n_unknown = 0
    n_backoffs = 0
    log_score = 0.0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(0, end - order) : end])
        while len(ngram) > 1 and counts[ngram] == own[ngram]:
            ngram, n_backoffs, log_score = (
                ngram[1:],
                n_backoffs + 1,
                log_score + math.log10(0.4),
            )
        ngram_count, context_count = (
            counts[key] - own[key] for key in (ngram, ngram[:-1])
        )
        n_unknown += not ngram_count
        log_score += math.log10(
            ngram_count / context_count if ngram_count else 0.4 / (context_count + 1)
        )
    return (
        len(words),
        n_unknown,
        n_backoffs,
        log_score,
        10 ** (-log_score / len(words)) if words else None,
    )


def against_rest(rows):
    counts = count((text for _, text in rows), 3)
    return [(id_, *score(text, counts, 3, count([text], 3))) for id_, text in rows]


def assert_scores(df, expected):
    def sort_rows(rows):
        return sorted(map(tuple, rows), key=lambda row: str(row[:4]))

    assert sort_rows(df.collect()) == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


def test_query_matches_leave_one_out_reference(spark, given):
    rows = table_rows(given, "documents", "doc_id", "text")
    assert_scores(queries.backoff_scores(spark, given.folder), against_rest(rows))


def test_scores_edge_case_rows_across_many_shards_and_waves(spark, monkeypatch):
    monkeypatch.setattr(count_tables, "NGRAMS_PER_SHARD", 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000, 40),
        *(generate_text(seed, 50, 60) for seed in range(1, 30)),
    ]
    rows = [*enumerate(texts), (None, "one same"), (3, "one")]
    assert_scores(
        backoff.score_leave_one_out(documents(spark, rows)), against_rest(rows)
    )


def test_fitted_model_scores_new_documents(spark):
    corpus = [generate_text(seed, 200, 8) for seed in range(10)]
    rows = [*enumerate([*EDGE_CASE_TEXTS, generate_text(99, 100, 10), corpus[0]])]
    model = backoff.fit_model(documents(spark, enumerate(corpus)), order=4)
    counts = count(corpus, 4)
    stored_counts = sorted(row["count"] for row in model.counts.rows().collect())
    assert stored_counts == sorted(n for ngram, n in counts.items() if ngram)
    expected = [(id_, *score(text, counts, 4)) for id_, text in rows]
    assert_scores(backoff.score_documents(documents(spark, rows), model), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words(spark, rows):
    assert_scores(
        backoff.score_leave_one_out(documents(spark, rows)), against_rest(rows)
    )


def test_count_and_join_reuse_one_shuffle(spark):
    with ScratchDir(spark) as scratch:
        blocks = count_tables.write_blocks(
            documents(spark, [(1, generate_text(1, 99, 9))]), scratch
        )
        (wave,) = count_tables.Ngrams(blocks, attrgetter("hashes"), 1).exploded(2)
        joined_df = wave.join(wave.count(2))
        assert joined_df.collect() and "ReusedExchange" in get_executed_plan(joined_df)


def test_partition_count_and_row_size_stay_bounded_as_shard_count_grows(spark):
    df = documents(
        spark, [(seed, generate_text(seed, 2000, 10**9)) for seed in range(40)]
    )
    with ScratchDir(spark) as scratch:
        blocks = count_tables.write_blocks(df.repartition(40), scratch)
        ngrams = count_tables.Ngrams(blocks, attrgetter("hashes"), 1)
        for n_shards in 8, 800:
            wave_df = next(ngrams.exploded(n_shards)).rows
            assert wave_df.rdd.getNumPartitions() <= max(
                8, spark.sparkContext.defaultParallelism
            )
            assert (
                wave_df.agg(F.avg(F.length("keys") / 8)).first()[0]
                >= waves.MIN_ROW_KEYS
            )


def test_multi_hop_shuffle_preserves_scores(spark, monkeypatch):
    """These row and relay sizes force two shuffle hops, with buckets that span wave boundaries."""
    monkeypatch.setattr(count_tables, "NGRAMS_PER_SHARD", 200)
    monkeypatch.setattr(waves, "MIN_ROW_KEYS", 2000)
    monkeypatch.setattr(waves, "RELAY_KEYS", 16_000)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(seed, 200, 30) for seed in range(30))]
        )
    )
    assert_scores(
        backoff.score_leave_one_out(documents(spark, rows)), against_rest(rows)
    )


@for_all(st.lists(st.integers(0, 2**63 - 1)))
def test_varint_encoding_round_trips(values):
    packed, _ = packing.encode_varints(np.array(values, np.int64))
    assert packing.decode_varints(packed).tolist() == values
