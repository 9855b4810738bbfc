"""Test repeated passage detection against a brute-force index of all word n-grams."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from boxsieve.llm import queries, repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    generate_text,
    table_rows,
    words_of,
)


def find_expected_passages(rows, length):
    texts = {id_: text or "" for id_, text in rows if id_ is not None}
    windows, doc_ids_by_window = {}, defaultdict(set)
    for id_, words in ((id_, words_of(text)) for id_, text in texts.items()):
        windows[id_] = [
            tuple(words[i : i + length]) for i in range(len(words) - length + 1)
        ]
        for window in windows[id_]:
            doc_ids_by_window[window].add(id_)
    for id_, text in texts.items():
        word_spans = [match.span() for match in re.finditer(r"[^\x20\x09-\x0D]+", text)]
        for is_copy in False, True:
            runs = []
            for start, ids in enumerate(map(doc_ids_by_window.get, windows[id_])):
                if len(ids) > 1 and (min(ids) < id_) == is_copy:
                    if not runs or start > runs[-1][1]:
                        runs.append([start, 0, set()])
                    runs[-1][1:] = start + length, runs[-1][2] | ids
            for start, end, ids in runs:
                passage = (
                    id_,
                    is_copy,
                    start,
                    end - start,
                    word_spans[start][0],
                    word_spans[end - 1][1],
                )
                yield passage, {
                    other_id for other_id in ids - {id_} if (other_id < id_) == is_copy
                }


def assert_passages(df, rows, length):
    actual = df.collect()
    expected = dict(find_expected_passages(rows, length))
    assert actual and sorted(row[:-1] for row in actual) == sorted(expected)
    assert all(row.other_doc_id in expected[row[:-1]] for row in actual)


def test_query_finds_all_repeats_of_at_least_fifty_words(spark, given):
    rows = table_rows(given, "documents", "doc_id", "text")
    assert_passages(queries.repeated_passages(spark, given.folder), rows, 50)


@pytest.mark.parametrize("length, part_size", [(10, 2048), (12, 3), (1, 5)])
def test_overlapping_matches_are_exact_even_with_split_prefix_groups(
    spark, monkeypatch, length, part_size
):
    """With a three-word vocabulary, the best match is often not adjacent in suffix order."""
    monkeypatch.setattr(repeats, "PART_SUFFIXES", part_size)
    rng = random.Random(3)
    passage = generate_text(0, 40).replace("a", "ä").split()
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[7] + " same",
        *(generate_text(seed, 60, 3) for seed in range(25)),
    ]
    for seed in range(25):
        start = rng.randrange(30)
        separator = rng.choice([" ", "\n", "  "])
        excerpt = separator.join(passage[start : start + rng.randrange(8, 25)])
        texts.append(
            f"😀 {generate_text(seed, 7)} {excerpt} {generate_text(seed + 50, 9)}"
        )
    rows = [*enumerate(texts, -5), (None, texts[20]), (20, texts[25])]
    assert_passages(
        repeats.find_repeated_passages(documents(spark, rows), length), rows, length
    )


def test_remove_repeats_keeps_only_first_occurrence(spark):
    shared_text = generate_text(1, 50)
    other_text = generate_text(2, 60)
    long_text = generate_text(3, 50_000)
    unchanged_rows = [
        (1, f"é {shared_text} {other_text}"),
        (4, generate_text(1, 49)),
        (5, None),
        (None, shared_text),
    ]
    rows_with_repeats = [
        (2, f"😀 {shared_text} and {other_text}"),
        (3, f"{long_text} {shared_text} ."),
    ]
    df = documents(spark, [*unchanged_rows, *rows_with_repeats])
    result_df = repeats.remove_repeats(df)
    assert result_df.columns == df.columns
    expected = [*unchanged_rows, (2, "😀  and "), (3, f"{long_text}  .")]
    assert row_multiset(result_df, "doc_id", "text") == Counter(expected)


def test_removes_repeats_per_row_when_ids_are_duplicated(spark):
    shared_text = generate_text(1, 60)
    unrelated_text = generate_text(2, 70)
    unchanged_rows = [(1, shared_text), (2, unrelated_text), (2, None)]
    df = documents(
        spark,
        [
            *unchanged_rows,
            (2, f"{shared_text} end"),
            (2, f"{unrelated_text} {shared_text}"),
        ],
    )
    expected = [*unchanged_rows, (2, " end"), (2, f"{unrelated_text} ")]
    assert row_multiset(repeats.remove_repeats(df), "doc_id", "text") == Counter(
        expected
    )


def test_handles_empty_table(spark):
    assert repeats.find_repeated_passages(documents(spark, [])).count() == 0
