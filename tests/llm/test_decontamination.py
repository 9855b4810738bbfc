"""Test detection of verbatim and re-parameterised benchmark items. All questions are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from boxsieve import frames, skew
from boxsieve.frames import create_local_df
from boxsieve.llm import decontamination, queries
from boxsieve.llm.decontamination import MatchConfig
from boxsieve.llm.templates import WordLists
from boxsieve.storage import ScratchDir
from tests.llm import leaks_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    get_executed_plan,
    generate_text,
    table_rows,
)

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market while {} rides {} {} to the mill. "
    "If {} then walks home again, how much farther has {} gone than {} has?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", 3, "miles", "Ben", 8, "miles", "Ann", "she", "Ben"
)
SHORT_QUESTION = "Which gas do green plants absorb?"
PASSAGE = generate_text(1, 60)
INSTRUCTION = "Read the question below with care and then give the best answer that you can think of."


def make_benchmark_df(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


@pytest.fixture
def items(spark):
    rows = [
        *[(1, ORIGINAL_QUESTION)] * 2,
        (2, SHORT_QUESTION),
        (None, PASSAGE),
        (4, None),
        (5, ""),
        (6, "one"),
    ]
    return make_benchmark_df(spark, rows)


def test_query_finds_benchmark_items_in_documents(spark, larger):
    def normalize_texts(rows):
        return [
            (id_, " ".join(["", *re.findall(r"\w+", text.lower()), ""]))
            for id_, text in rows
        ]

    texts = normalize_texts(table_rows(larger, "documents", "doc_id", "text"))
    questions = normalize_texts(table_rows(larger, "benchmark", "item_id", "text"))
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, question in questions
        if question in text
    ]
    result_df = queries.benchmark_leaks(spark, larger.folder)
    assert expected and row_multiset(result_df, "doc_id", "item_id") == Counter(
        expected
    )


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_reparameterised_items_match_only_with_consistent_substitutions(
    spark, items, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    consistent_variant = QUESTION_TEMPLATE.format(
        "Raj", "twelve", "km", "Zoë", "1,200.5", "km", "Raj", "he", "Zoë"
    )
    inconsistent_variant = QUESTION_TEMPLATE.format(
        "Raj", 5, "km", "Raj", 5, "feet", "Kim", "he", "Lee"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, f"{generate_text(2, 50_000)} {ORIGINAL_QUESTION} {generate_text(3, 9)}")]
        * 2,
        (21, ORIGINAL_QUESTION.upper().replace(" ", " -\n")),
        (22, f"Homework: {consistent_variant}"),
        (23, inconsistent_variant),
        (24, f"{inconsistent_variant} {generate_text(4, 30)} {consistent_variant}"),
        (None, f"Quiz. {SHORT_QUESTION.lower()} Think."),
        (26, " ".join(PASSAGE.split()[20:33])),
        (27, " ".join(PASSAGE.split()[20:32])),
        (28, "Ann Ben 3 8 miles " * 20),
    ]
    result_df = decontamination.find_contamination(documents(spark, rows), items)
    assert row_multiset(
        result_df, "doc_id", "item_id", "n_matched", "reparameterised"
    ) == Counter(
        [
            (20, 1, 30, False),
            (21, 1, 30, False),
            (22, 1, 30, True),
            (24, 1, 30, True),
            (None, 2, 6, False),
            (26, None, 13, False),
        ]
    )


def collect_contamination_matches(spark, texts, questions, config=MatchConfig()):
    input_dfs = documents(spark, enumerate(texts)), make_benchmark_df(
        spark, enumerate(questions)
    )
    result_df = decontamination.find_contamination(*input_dfs, config)
    return sorted(row_multiset(result_df, "doc_id", "item_id", "reparameterised"))


def test_shared_instruction_alone_is_not_contamination(spark):
    questions = [f"{INSTRUCTION} {generate_text(n, 12)}?" for n in range(200)]
    questions += [questions[9].upper()] * 2 + [questions[9]] * 4
    questions += [f"{INSTRUCTION} {n} + {n * n}" for n in range(206, 226)]
    questions += [f"{INSTRUCTION} Define Osmosis.", f"{INSTRUCTION} why"]
    contaminated_texts = [
        questions[7],
        questions[9],
        questions[210],
        f"{INSTRUCTION} 1 + 1",
        questions[226],
    ]
    clean_texts = [
        f"{generate_text(n, 20)} {INSTRUCTION} {generate_text(n + 1, 20)}"
        for n in range(1000, 1200)
    ]
    clean_texts += [f"{INSTRUCTION} {generate_text(5, 3)}"]
    duplicate_matches = [(1, item_id, False) for item_id in (9, *range(200, 206))]
    expected = [
        (0, 7, False),
        *duplicate_matches,
        (2, 206, True),
        (2, 210, False),
        (3, 206, True),
    ]
    assert collect_contamination_matches(
        spark, contaminated_texts + clean_texts, questions
    ) == [*expected, (4, 226, False)]


def test_equal_numbers_can_vary_independently_and_lowercase_names_match(spark):
    shop_template = "A shop sells {} pens for {} dollars and {} books for {} dollars. What do {} pens cost?"
    lowercase_variant = QUESTION_TEMPLATE.format(
        "raj", 5, "km", "mark", 1, "km", "raj", "he", "mark"
    ).lower()
    french_template = "{} parcourt {} {} chaque matin pour aller à son travail. Quelle est sa vitesse ?"
    texts = [
        shop_template.format(5, 7, 3, 9, 4),
        f"Some Title. {lowercase_variant}",
        french_template.format("léa", 9, "mètres"),
    ]
    texts += ["Light drives the process of photosynthesis."]
    questions = [
        shop_template.format(*[2] * 5),
        ORIGINAL_QUESTION,
        french_template.format("Paul", "douze", "kilomètres"),
    ]
    questions += ["Describe the process of photosynthesis."]
    assert collect_contamination_matches(spark, texts, questions) == [
        (0, 0, True),
        (1, 1, True),
        (2, 2, True),
    ]


def test_word_lists_are_configurable(spark):
    template = "o tanque recebe {} {} de água e perde {} {} por dia de calor"
    texts = [template.format("três", "baldes", "oito", "baldes")]
    questions = [template.format("dois", "copos", "sete", "copos")]
    word_lists = WordLists(
        ["dois", "três", "sete", "oito"], ["baldes", "copos"], [], []
    )
    assert collect_contamination_matches(
        spark, texts, questions, MatchConfig(word_lists=word_lists)
    ) == [(0, 0, True)]


def generate_questions(rng):
    """Yield tokenized questions from a few templates, often with inconsistent or repeated slot values."""
    values_by_kind = {
        "name": ["Ann", "Ben", "Kim", "Lee", "Raj", "Zoë"],
        "unit": ["km", "mile", "miles", "$", "hours"],
        "number": ["2", "2", "7", "1,200.5", "twelve"],
        "pronoun": ["he", "she"],
    }
    slots = [(kind, n) for kind in values_by_kind for n in range(2)]
    tokens = [*generate_text(7, 14).split(), *slots]
    templates = [rng.choices(tokens, k=rng.randrange(3, 30)) for _ in range(25)]
    templates += [[*INSTRUCTION.split(), *template[:9]] for template in templates[:8]]
    templates += [[*templates[0], *["0"] * 20], templates[1][:9] * 3]
    while True:
        bindings = {slot: rng.choice(values_by_kind[slot[0]]) for slot in slots}
        is_inconsistent, words = rng.random() < 0.3, []
        for token in rng.choice(templates):
            should_resample = is_inconsistent and token in bindings
            words.append(
                rng.choice(values_by_kind[token[0]])
                if should_resample
                else bindings.get(token, token)
            )
        yield words


@pytest.mark.parametrize("max_broadcast", [frames.MAX_BROADCAST_VALUES, 1500])
def test_generated_questions_match_brute_force(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", max_broadcast)
    rng = random.Random(max_broadcast)
    question_iter, rows = generate_questions(rng), []
    questions = [(n, " ".join(next(question_iter))) for n in range(80)]
    for n in range(150):
        words = [
            *next(question_iter),
            *rng.choice(questions)[1].split(),
            *next(question_iter),
        ]
        words.insert(rng.randrange(len(words)), "stray")
        text = " ".join(words[rng.randrange(12) :])
        rows.append((n % 140, rng.choice([str, str.lower, str.upper])(text)))
    expected = leaks_model.find_leaks(rows, questions)
    assert (
        {row[-1] for row in expected}
        == {row[-2] < 0.8 for row in expected}
        == {True, False}
    )
    result_df = decontamination.find_contamination(
        documents(spark, rows), make_benchmark_df(spark, questions)
    )
    assert row_multiset(result_df) == Counter(expected)


def test_long_run_of_zeros_is_scanned_once_with_bounded_matches(spark):
    questions = [
        f"Find the rank of this matrix: {'0 ' * 100}",
        *(generate_text(n, n) for n in range(4, 9)),
    ]
    with ScratchDir(spark) as scratch:
        index = decontamination._BenchmarkIndex(
            make_benchmark_df(spark, enumerate(questions)), MatchConfig(), scratch
        )
        windows_df = index.likely_windows(
            scratch.write(documents(spark, [(1, "0 " * 500_000)]))
        )
        plan = get_executed_plan(windows_df)
        assert len(re.findall(r"FileScan parquet \[doc_id", plan)) == 1
        assert plan.count("regexp_extract_all") == 1 and not re.search(
            "Python|Arrow|Pandas", plan
        )
        assert index.matches(scratch.write(windows_df)).count() == 100 - 8 + 1


def test_decontaminate_preserves_clean_rows(spark, items):
    clean_rows = [
        (1, None),
        (2, generate_text(5, 99)),
        (2, generate_text(5, 99)),
        (None, "no id"),
    ]
    df = documents(spark, [*clean_rows, (3, ORIGINAL_QUESTION)])
    result_df = decontamination.decontaminate(df, items)
    assert (result_df.columns, row_multiset(result_df, "doc_id", "text")) == (
        df.columns,
        Counter(clean_rows),
    )


def test_handles_empty_tables(spark, items):
    assert decontamination.find_contamination(documents(spark, []), items).count() == 0
    df = documents(spark, [(1, ORIGINAL_QUESTION)])
    assert (
        decontamination.find_contamination(df, make_benchmark_df(spark, [])).count()
        == 0
    )
