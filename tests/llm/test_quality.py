"""Test the quality filter's text metrics, scoring formula and accuracy on held-out labels."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise

import pytest

from boxsieve import skew
from boxsieve.frames import create_local_df
from boxsieve.llm import quality, queries, statements
from boxsieve.llm.copy_weights import compute_text_weights
from boxsieve.storage import ScratchDir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    make_near_duplicates,
    documents,
    generate_text,
    run_reference_sql,
    table_rows,
    words_of,
)

METRIC_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def compute_expected_metrics(text):
    words, text = words_of(text), text or ""
    lines = list(filter(words_of, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_query_metrics_match_reference_sql(spark, given):
    result_df = queries.quality_verdicts(spark, given.folder)
    assert row_multiset(result_df, "doc_id", *METRIC_COLUMNS) == run_reference_sql(
        given, statements.TEXT_METRICS_SQL
    )


def test_falls_back_to_base_rules_without_trusted_documents(spark):
    repeated_text = f"{generate_text(1, 15)} | {generate_text(1, 15)}"
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 49),
        generate_text(2, 50),
        f"{repeated_text} {generate_text(3, 29)}",
        f"{repeated_text} <#>",
    ]
    texts += [f"{repeated_text} {generate_text(3, 28)}", generate_text(4, 900_000)]
    rows = [*enumerate(texts), (None, texts[11]), (11, texts[11])]
    df = documents(spark, rows, 1)
    log_ratios = quality.fit_log_ratios(df, df.limit(0))
    expected = [
        (id_, *(metrics := compute_expected_metrics(text)), not metrics[-1])
        for id_, text in rows
    ]
    assert row_multiset(
        quality.assess_quality(df, log_ratios), "doc_id", *METRIC_COLUMNS, "kept"
    ) == Counter(expected)


def test_score_is_mean_log_ratio(spark):
    texts = [f"{generate_text(seed, 60, 20)}." for seed in range(6)]
    texts.append(generate_text(9, 60, 20).replace(" ", "!! "))
    tokens = [re.findall(r"\w+|[^\w\s]+", text) for text in texts]
    ngrams = [[*doc_tokens, *pairwise(doc_tokens)] for doc_tokens in tokens]
    corpus_counts = Counter(sum(ngrams, []))
    trusted_counts = Counter(sum(ngrams[:3], []))
    trusted_fraction = trusted_counts.total() / corpus_counts.total()
    expected = [
        sum(
            math.log(
                (trusted_counts[ngram] + 10)
                / (corpus_counts[ngram] * trusted_fraction + 10)
            )
            for ngram in doc_ngrams
        )
        / len(doc_ngrams)
        for doc_ngrams in ngrams
    ]
    df = documents(spark, enumerate(texts))
    trusted_ids_df = create_local_df(
        spark, [(0,), (1,), (2,), (2,), (None,), (77,)], "doc_id long"
    )
    log_ratios = quality.fit_log_ratios(df, trusted_ids_df, n_buckets=1 << 22)
    scores = dict(
        row_multiset(quality.assess_quality(df, log_ratios), "doc_id", "score").keys()
    )
    assert [scores[n] for n in range(7)] == pytest.approx(expected)
    top_scoring_df = quality.filter_by_quality(
        df, log_ratios, min_score=max(scores.values())
    )
    assert (top_scoring_df.columns, top_scoring_df.count()) == (df.columns, 1)


def test_accuracy_on_held_out_labels(spark, larger):
    df = queries.read_documents(spark, larger.folder)
    trusted_ids_df = queries.read_trusted_ids(spark, larger.folder).filter(
        "doc_id % 2 = 0"
    )
    assessed_df = quality.assess_quality(
        df, quality.fit_log_ratios(df, trusted_ids_df)
    ).filter("NOT base_failed")
    predictions = dict(row_multiset(assessed_df, "doc_id", "kept").keys())
    labels = table_rows(larger, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (label, predictions[id_])
        for id_, label in labels
        if id_ % 2 and id_ in predictions
    )
    assert confusion_matrix[1, True] > 100 and confusion_matrix[1, False] <= 1
    assert confusion_matrix[0, False] > 10 and confusion_matrix[0, True] <= 1


def test_duplicate_text_counts_once_and_is_trusted_if_any_copy_is(spark):
    rows = [(id_, generate_text(id_, 60, 300)) for id_ in range(6)]
    duplicates = [
        (None, rows[0][1]),
        (9, rows[0][1]),
        rows[1],
        (None, rows[5][1]),
    ] * 100
    trusted_ids_df = create_local_df(spark, [(0,), (1,)], "doc_id long")
    baseline_ratios = quality.fit_log_ratios(documents(spark, rows), trusted_ids_df)
    ratios_with_duplicates = quality.fit_log_ratios(
        documents(spark, rows + duplicates), trusted_ids_df
    )
    assert abs(ratios_with_duplicates - baseline_ratios).max() < 1e-9


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, -1])
def test_weights_are_inverse_to_near_duplicate_cluster_size(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    clusters = [
        make_near_duplicates(generate_text(size, 400), size, 1)
        for size in (1, 2, 7, 60)
    ]
    texts = [*sum(clusters, []), *clusters[0] * 3000]
    trusted_ids_df = create_local_df(spark, [(0,), (3,), (4,)], "doc_id long")
    with ScratchDir(spark) as scratch:
        weights_df = compute_text_weights(
            documents(spark, enumerate(texts)), trusted_ids_df, scratch
        )
        totals = {
            text: sums for text, *sums in weights_df.groupBy("text").sum().collect()
        }
    for cluster, n_trusted in zip(clusters, [1, 0, 2, 0]):
        for index, text in enumerate(cluster):
            expected = 1 / len(cluster), 1 / n_trusted if index < n_trusted else 0
            assert totals[text] == pytest.approx(expected, rel=0.05)


def test_keeps_clean_texts_with_many_duplicates(spark, larger):
    rows = table_rows(larger, "documents", "doc_id", "text")
    trusted_ids_df = queries.read_trusted_ids(spark, larger.folder)
    high_quality_ids = {row.doc_id for row in trusted_ids_df.collect()}
    trusted_ids_df = trusted_ids_df.filter("doc_id % 2 = 0")

    def get_retained_ids(rows):
        df = documents(spark, rows)
        filtered_df = quality.filter_by_quality(
            df, quality.fit_log_ratios(df, trusted_ids_df)
        )
        return {id_ for (id_,) in row_multiset(filtered_df, "doc_id")}

    baseline_ids = get_retained_ids(rows)
    duplicates = []
    clean_rows = [
        row
        for row in rows
        if row[0] in high_quality_ids & baseline_ids and len(words_of(row[1])) < 150
    ]
    for is_held_out in 0, 1:
        originals = [text for id_, text in clean_rows if id_ % 2 == is_held_out]
        for n_changes in range(3):
            duplicates += make_near_duplicates(originals[n_changes], 1000, n_changes)
    duplicates = dict(enumerate(duplicates, 10**9))
    assert get_retained_ids([*rows, *duplicates.items()]) == baseline_ids | set(
        duplicates
    )


def test_handles_empty_table(spark):
    empty_df = documents(spark, [])
    assert (
        quality.assess_quality(
            empty_df, quality.fit_log_ratios(empty_df, empty_df)
        ).collect()
        == []
    )
