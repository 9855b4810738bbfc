"""Test phrase counts and collocations against the reference SQL and a brute-force n-gram count."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st

from boxsieve.frames import TooLargeError, create_local_df
from boxsieve.llm import collocations, pair_tiles, queries, statements, waves
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    generate_text,
    run_reference_sql,
    with_clashing_columns,
)


def make_corpus_df(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "lang string, text string").coalesce(3)
    )


def count_all_phrases(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for n in range(1, max_words + 1):
                ngrams = zip(*(words[i:] for i in range(n)))
                counts.update(
                    ("und" if lang is None else lang, phrase) for phrase in ngrams
                )
    return counts


def rank_expected_collocations(counts, min_count):
    candidates = {
        key: n for key, n in counts.items() if len(key[1]) > 1 and n >= min_count
    }
    nested_phrases = {
        (lang, words[i:j])
        for (lang, words), n in candidates.items()
        for i in range(len(words))
        for j in range(i + 2, min(i + len(words), len(words) + 1))
        if 100 * n >= 50 * counts[lang, words[i:j]]
    }
    totals, rows, ranks = Counter(), [], Counter()
    for (lang, words), n in counts.items():
        totals[lang] += n * (len(words) == 1)
    for lang, words in candidates.keys() - nested_phrases:
        n = counts[lang, words]
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        scores = [10**6 * n * n // (left * right) for left, right in split_counts]
        weakest_split = split_counts[scores.index(min(scores))]
        rows.append((-min(scores), -n, " ".join(words).encode(), lang, weakest_split))
    for score, n, phrase, lang, weakest_split in sorted(rows):
        ranks[lang] += 1
        yield lang, ranks[lang], phrase.decode(), -n, *weakest_split, totals[
            lang
        ], -score


def test_query_matches_reference_sql(spark, larger):
    result_df = queries.top_collocations(spark, larger.folder)
    assert (
        row_multiset(result_df)
        == run_reference_sql(larger, statements.TOP_COLLOCATIONS_SQL)
        != Counter()
    )
    assert {
        dtype for name, dtype in result_df.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}


def test_handles_edge_case_rows_and_longer_phrases_across_tiles_and_waves(
    spark, monkeypatch
):
    monkeypatch.setattr(pair_tiles, "PAIRS_PER_TILE", 1500)
    monkeypatch.setattr(pair_tiles, "MAX_BAND_IDS", 500)
    monkeypatch.setattr(waves, "MIN_ROW_KEYS", 1000)
    rng = random.Random(1)
    fragments = ["of the", "New York City", "a\tb  c d", *".,;:!?\n\v"] * 20
    fragments += generate_text(1, 900, 10**6).split()
    texts = [
        *EDGE_CASE_TEXTS * 3,
        "😀 ￿. é z. z é. " * 3,
        "la " * 3000,
        generate_text(2, 30_000, 700),
    ]
    texts += [" ".join(rng.choices(fragments, k=150)) for _ in range(90)]
    rows = [(rng.choice(["en", "en", "", None, "und"]), text) for text in texts]
    rows += [("de", "ends here")] * 3 + [("fr", " . ")]
    counts = count_all_phrases(rows, 4)

    result = collocations.count_phrases(
        make_corpus_df(spark, rows), min_count=3, max_words=4
    )
    frequent_phrases = [
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in counts.items()
        if n >= 3
    ]
    assert row_multiset(result.phrases) == Counter(frequent_phrases)
    assert row_multiset(collocations.rank_collocations(result)) == Counter(
        rank_expected_collocations(counts, 3)
    )


def test_counts_are_exact_across_multiple_panels(spark, monkeypatch):
    original_panels = pair_tiles.panels
    recorded_panels = []
    monkeypatch.setattr(pair_tiles, "MAX_BAND_IDS", 5)
    monkeypatch.setattr(pair_tiles, "MAX_PANEL_CELLS", 140)
    monkeypatch.setattr(
        pair_tiles,
        "panels",
        lambda *args: recorded_panels.append([*original_panels(*args)])
        or recorded_panels[-1],
    )
    texts = [
        "a b c d e f g h i j k l",
        "l k j i h g f e d c b a",
        "a c e",
        "k l k l",
        "b d",
    ]
    rows = [("en", text) for n, text in enumerate(texts) for _ in range(6 - n)]
    result = collocations.count_phrases(make_corpus_df(spark, rows), min_count=3)
    counts = count_all_phrases(rows, 3)
    frequent_phrases = [
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in counts.items()
        if n >= 3
    ]
    assert row_multiset(result.phrases) == Counter(frequent_phrases)
    assert [len(level) for level in recorded_panels] == [2, 3]


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    n = 10**15
    count_by_phrase = {
        "a": 3 * n,
        "b": 3 * n + 1,
        "c": 3 * n + 7,
        "a b": 3 * n,
        "b c": 2 * n,
        "a b c": n,
    }
    count_by_phrase |= {
        "x": 10**9,
        "y": 10**9,
        "z": 10**10,
        "x y": 21,
        "y z": 20,
        "x y z": 10,
    }
    counts = Counter(
        {
            ("en", tuple(phrase.split())): count
            for phrase, count in count_by_phrase.items()
        }
    )
    rows = [
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in counts.items()
    ]
    phrases_df = create_local_df(
        spark, rows, "lang string, phrase string, n_words int, count long"
    )
    totals_df = (
        phrases_df.filter("n_words = 1")
        .groupBy("lang")
        .sum("count")
        .toDF("lang", "total")
    )
    actual = row_multiset(
        collocations.rank_collocations(collocations.PhraseCounts(phrases_df, totals_df))
    )
    assert actual == Counter(rank_expected_collocations(counts, 10))
    expected_scores = {"a b": 999_999, "a b c": 111_111, "x y": 0, "x y z": 0}
    assert {row[2]: row[-1] for row in actual} == expected_scores


@pytest.mark.parametrize(
    "rows", [[], [("en", None), (None, "too rare")], [("en", "a. " * 10)]]
)
def test_returns_no_collocations_without_frequent_phrases(spark, rows):
    counts = collocations.count_phrases(make_corpus_df(spark, rows))
    assert collocations.rank_collocations(counts).collect() == []


@for_all(
    st.lists(
        st.tuples(*[st.integers(1, 600) | st.integers(1, 2**32 - 2)] * 2), min_size=1
    )
)
def test_dense_and_sparse_tiles_produce_exact_counts(pairs):
    row_edges = [0, 2, 9, 1000, 2**31, 2**32 - 1]
    column_edges = [0, 550, 2**32 - 1]
    tiling = pair_tiles.Tiling(
        np.array(row_edges, np.uint64), np.array(column_edges, np.uint64)
    )
    keys, counts = tiling.tally(*np.array(pairs).T, 0, 2**64 - 1)
    actual, tiles = Counter(), tiling.of(keys)
    for tile in set(tiles.tolist()):
        tile_keys, totals = tiling.add_up(
            tile, [(keys[tiles == tile], counts[tiles == tile])] * 2
        )
        assert tiling.first_key(
            tile
        ) <= tile_keys.min() and tile_keys.max() < tiling.first_key(tile + 1)
        actual.update(
            dict(zip(zip(*(ids.tolist() for ids in tiling.pairs(tile_keys))), totals))
        )
    assert actual == Counter(pairs * 2)


@for_all(
    st.lists(
        st.tuples(st.integers(1, 2**36 - 1), st.integers(1, 2**31 - 1)), min_size=1
    )
)
def test_panels_count_pairs_beyond_64_bit_key_space(pairs):
    row_edges = np.arange(65, dtype=np.uint64) << 30
    column_edges = np.array([0, 99, 2**31], np.uint64)
    actual = Counter()
    for tiling in pair_tiles.panels(row_edges, column_edges):
        mid_key = tiling.first_key(len(tiling) // 2)
        end_key = tiling.first_key(len(tiling))
        for key_range in (0, mid_key - 1), (mid_key, end_key - 1):
            keys, counts = tiling.tally(*np.array(pairs).T, *key_range)
            actual.update(
                dict(zip(zip(*(ids.tolist() for ids in tiling.pairs(keys))), counts))
            )
    assert actual == Counter(pairs)


def test_tiling_raises_on_key_overflow():
    edges = np.array([0, 2**32], np.uint64)
    with pytest.raises(TooLargeError):
        pair_tiles.Tiling(edges, edges)
