"""Tests for static and mined URL rules. All URLs and labels are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from boxsieve import skew
from boxsieve.frames import create_local_df
from boxsieve.llm import queries, statements, url_rules
from tests.llm.corpus import (
    row_multiset,
    get_executed_plan,
    run_reference_sql,
    with_clashing_columns,
)

WORDS = [a + b for a in "abcdefgh" for b in "abcdefgh"]
LONG_URL = "http://spam.net/" + "/".join(WORDS)


def generate_labelled_urls(seed, n):
    """Yield (url, is_bad, tokens) with one bad host, one bad host/path pair and 4% label noise."""
    rng = random.Random(seed)
    for i in range(n):
        host = rng.choice(["casino", "free", "news", "shop", "wiki"])
        path = rng.choice(["bonus", "help", "story"])
        is_bad = host == "casino" or (host, path) == ("free", "bonus")
        tokens = "host:net", f"host:{host}", f"path:{path}"
        yield f"http://{host}.net/{path}/{i}", is_bad != (rng.random() < 0.04), tokens


def make_pages_df(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "page_id long, url string")
    )


def mine_rules_from_rows(spark, rows, **thresholds):
    return url_rules.mine_rules(
        create_local_df(spark, rows, "url string, is_bad boolean"), **thresholds
    )


def expand_rules(mined):
    """Return (tokens, support, confidence) for each rule and combination of equivalent tokens."""
    equivalent_tokens = defaultdict(list)
    for token, canonical_token in mined.twins.collect():
        equivalent_tokens[canonical_token].append(token)
    return sorted(
        (sorted(tokens), rule.support, rule.confidence)
        for rule in mined.rules.collect()
        for tokens in product(*map(equivalent_tokens.get, rule.tokens))
    )


@pytest.fixture(scope="module")
def mined(spark):
    return mine_rules_from_rows(
        spark,
        [
            *(row[:2] for row in generate_labelled_urls(1, 999)),
            (None, True),
            ("x", None),
        ],
    )


def test_query_applies_static_rules_without_python_udfs(spark, larger):
    verdicts_df = queries.url_verdicts(spark, larger.folder)
    static_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL) v"
    )
    assert row_multiset(static_verdicts_df) == run_reference_sql(
        larger, statements.LISTED_URL_VERDICTS_SQL
    )
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD", get_executed_plan(verdicts_df)
    )


def test_mined_rules_are_minimal_high_confidence_itemsets(mined):
    total_counts, bad_counts = Counter(), Counter()
    for _, is_bad, tokens in generate_labelled_urls(1, 999):
        itemsets = [
            frozenset(itemset) for n in (1, 2, 3) for itemset in combinations(tokens, n)
        ]
        total_counts.update(itemsets)
        bad_counts.update(itemsets * is_bad)
    rules = [
        tokens
        for tokens, n in bad_counts.items()
        if n >= 5 and n / total_counts[tokens] >= 0.8
    ]
    expected = {
        tokens: (bad_counts[tokens] / 1000, bad_counts[tokens] / total_counts[tokens])
        for tokens in rules
        if not any(other < tokens for other in rules)
    }
    assert len(expected) == 2
    assert {frozenset(rule[0]): rule[1:] for rule in expand_rules(mined)} == expected


def test_held_out_accuracy_with_broadcast_disabled(spark, mined, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    labels = {url: is_bad for url, is_bad, _ in generate_labelled_urls(2, 500)}
    empty_rules = url_rules.create_static_rules(spark, {})
    results = url_rules.classify_urls(
        make_pages_df(spark, enumerate(labels)), empty_rules, mined
    ).collect()
    assert len(results) == 500
    assert (
        sum((row.verdict == "block") == labels[row.url] for row in results)
        >= 0.93 * 500
    )


def test_classifies_edge_case_urls(spark, mined):
    long_host = "a." * 50_000 + "org"
    expected = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "://Example.ORG/es/É?a/b": ("example.org", "/es/É", "example.org/es/", "block"),
        "http://É.example.org/en/12#x": (
            "É.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://casino.org/": ("casino.org", "/", "org/", "allow"),
        "http://casino.org?u=http://a.com/fr/": ("casino.org", "", None, "block"),
        "http://a.com:80/de/\n": ("a.com:80", "/de/\n", None, "allow"),
        "http://ab.com/de/": ("ab.com", "/de/", "ab.com/", "allow"),
        f"http://{long_host}/": (long_host, "/", "org/", "allow"),
    }
    static_rules = url_rules.create_static_rules(
        spark, queries.URL_LIST | {"ab.com/": "allow"}
    )
    pages_df = make_pages_df(spark, [(None, url) for url in expected] * 2)
    result_df = url_rules.classify_urls(pages_df, static_rules, mined)
    actual = row_multiset(result_df, "url", "host", "path", "rule", "verdict")
    assert actual == Counter((url, *fields) for url, fields in expected.items())


def test_frequent_long_url_avoids_combinatorial_explosion(spark):
    rules = mine_rules_from_rows(
        spark, [(LONG_URL, True), ("http://news.net/", False)] * 50
    )
    expected = [["host:spam"], *([f"path:{word}"] for word in WORDS)]
    assert [rule[0] for rule in expand_rules(rules)] == expected
    unseen_df = make_pages_df(spark, [(1, "http://spam.net/other")])
    empty_rules = url_rules.create_static_rules(spark, {})
    assert (
        url_rules.classify_urls(unseen_df, empty_rules, rules).first().verdict
        == "block"
    )


def test_equivalent_tokens_expand_to_separate_rules(spark):
    good_urls = ["http://spam.net/", LONG_URL.replace("spam", "news")]
    rules = expand_rules(
        mine_rules_from_rows(
            spark, [(LONG_URL, True), *((url, False) for url in good_urls)] * 50
        )
    )
    assert [rule[0] for rule in rules] == [
        ["host:spam", f"path:{word}"] for word in WORDS
    ]


def test_rule_spanning_six_equivalence_classes_is_stored_once(spark):
    token_classes = [WORDS[start : start + 8] for start in range(0, 48, 8)]
    urls = [
        "http:///" + "/".join(sum(token_classes[:n] + token_classes[n + 1 :], []))
        for n in range(7)
    ]
    mined = mine_rules_from_rows(
        spark, [(urls[6], True)] * 5 + [(url, False) for url in urls[:6]] * 2
    )
    assert (mined.rules.count(), mined.twins.count()) == (1, 48)

    selected_words = [words[n] for n, words in enumerate(token_classes)]
    pages_df = make_pages_df(
        spark, enumerate(["http:///" + "/".join(selected_words), urls[0]])
    )
    result_df = url_rules.classify_urls(
        pages_df, url_rules.create_static_rules(spark, {}), mined
    )
    expected = [
        ("block", " ".join(f"path:{word}" for word in selected_words)),
        ("allow", None),
    ]
    assert row_multiset(result_df, "verdict", "mined_rule") == Counter(expected)


def test_long_url_of_common_words_avoids_combinatorial_explosion(spark):
    rows = [
        (LONG_URL, True),
        *((f"http://spam.net/{word}", False) for word in WORDS),
    ] * 5
    expected = [[f"path:{a}", f"path:{b}"] for a, b in combinations(WORDS, 2)]
    assert [
        rule[0] for rule in expand_rules(mine_rules_from_rows(spark, rows))
    ] == expected


def test_rules_and_verdicts_match_brute_force_for_mixed_length_urls(spark):
    rng = random.Random(3)
    rows = []
    total_counts = Counter()
    bad_counts = Counter()
    for _ in range(60):
        words = rng.sample(WORDS[:14], rng.choice([3, 5, 7, 9, 13]))
        words += ["twin"] * ("aa" in words)
        is_bad = rng.random() < len(words) / 15
        rows.append(("http:///" + "/".join(words), is_bad))
        tokens = sorted(f"path:{word}" for word in words)
        itemsets = [
            itemset
            for n in range(len(tokens))
            for itemset in combinations(tokens, n + 1)
        ]
        total_counts.update(itemsets)
        bad_counts.update(itemsets * is_bad)
    expected = []
    for tokens in sorted(bad_counts, key=len):
        n, confidence = bad_counts[tokens], bad_counts[tokens] / total_counts[tokens]
        if (
            n >= 5
            and confidence >= 0.8
            and not any({*rule[0]} < {*tokens} for rule in expected)
        ):
            expected.append((list(tokens), n / len(rows), confidence))
    assert max(len(rule[0]) for rule in expected) > 2
    mined = mine_rules_from_rows(spark, rows)
    assert expand_rules(mined) == sorted(expected)

    paths = [rng.sample([*WORDS[:15], "twin"], rng.randrange(6)) for _ in range(300)]
    pages_df = make_pages_df(
        spark, enumerate("http:///" + "/".join(words) for words in paths)
    )
    results = url_rules.classify_urls(
        pages_df, url_rules.create_static_rules(spark, {}), mined
    ).collect()
    assert len(results) == 300 and {row.verdict for row in results} == {
        "allow",
        "block",
    }
    for row in results:
        url_tokens = {f"path:{word}" for word in paths[row.page_id]}
        matched_rules = {
            " ".join(rule[0]): rule[2] for rule in expected if {*rule[0]} <= url_tokens
        }
        assert row.verdict == ("block" if matched_rules else "allow")
        assert (
            row.confidence
            == matched_rules.get(row.mined_rule)
            == max(matched_rules.values(), default=None)
        )


def test_empty_tables(spark):
    static_rules = url_rules.create_static_rules(spark, queries.URL_LIST)
    assert (
        url_rules.classify_urls(
            make_pages_df(spark, []), static_rules, mine_rules_from_rows(spark, [])
        ).collect()
        == []
    )
