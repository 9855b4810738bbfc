"""Test anchor-based PII detection against reference regexes. All personal data here is synthetic."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from boxsieve.llm import pii, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    generate_text,
    table_rows,
)

SCANNER = pii.Scanner()


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    reversed_digits = extract_digits(text)[::-1]
    doubled_sum = sum(2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2])
    return (
        14 <= len(reversed_digits) <= 19
        and (sum(reversed_digits[::2]) + doubled_sum) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_spans_with_regex(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = [
    *"@.+- ()0é😀İ\n٣_",
    "1.",
    "25",
    "256",
    "aZ",
    "b.C",
    "4111111111111111",
    "00000",
]


@settings(max_examples=3000, deadline=None)
@for_all(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_scanner_matches_reference_regexes(text):
    assert [
        span for span in SCANNER.spans(text) if span[0] in REFERENCE_PATTERNS
    ] == find_spans_with_regex(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("to Jo.Doe@mail.example.com.", "to [EMAIL]."),
        ("jo [at] example [dot] org, jo(at)example.org", "[SPELLED], [SPELLED]"),
        ("at 10.0.0.1 or 2001:DB8::8a2e:7334.", "at [IP] or [IPV6]."),
        ("ftp://jo:s3cr!t@host/file", "ftp://[LOGIN]@host/file"),
        (
            "GB82 WEST 1234 5698 7654 32 from DE89370400440532013000",
            "[IBAN] from [IBAN]",
        ),
        ("BE68 5390 0754 7034 then", "[IBAN] then"),
        (
            "Account no.: 12345678, SSN 000-12-3456",
            "Account no.: [ACCOUNT], SSN [ACCOUNT]",
        ),
        ("Tel. (555) 010-0199", "Tel. [CONTACT]"),
        (
            'TOKEN = "0a1b2c3d4e5f" api_key=ab12cd34ef',
            'TOKEN = "[SECRET]" api_key=[SECRET]',
        ),
        ("+1 (555) 010-0199, 4111-1111-1111-1111", "[PHONE], [CARD]"),
        ("jo@10.0.0.1", "[EMAIL]"),
    ],
)
def test_redacts_each_pii_type(text, expected):
    assert SCANNER.redacted(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        "version 1.2.3, 10.0.0.256, 4111111111111112, +1 555, @handle, a@b",
        "at 12:30:45 std::vector, GB83 WEST 1234 5698 7654 32, https://example.org:8080/a",
        "the hotel 1234567 took into account 12 cases; the secret: friendship.",
        "9" * 100_000 + ".1.1.1",
        "a1" * 100_000
        + "@" * 100_000
        + "a:" * 100_000
        + "token" * 20_000
        + "x" * 100_000,
    ],
    ids=range(5),
)
def test_no_false_positives_on_pii_like_text(text):
    assert SCANNER.spans(text) == []


def test_query_spans_match_reference_regexes(spark, given):
    report = {
        row[0]: row
        for row in queries.personal_data_report(spark, given.folder).collect()
    }
    for id_, text in table_rows(given, "documents", "doc_id", "text"):
        spans, row = find_spans_with_regex(text), report.pop(id_)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not report


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    clean_rows = list(enumerate(EDGE_CASE_TEXTS))
    df = documents(
        spark, [*clean_rows, (None, "😀 a@b.c"), *[(20, f"{long_text} 1.2.3.4")] * 2]
    )
    redacted_df = pii.redact(df)
    assert redacted_df.columns == df.columns
    expected = [*clean_rows, (None, "😀 [EMAIL]"), *[(20, f"{long_text} [IP]")] * 2]
    assert row_multiset(redacted_df, "doc_id", "text") == Counter(expected)
    spans_by_id = {
        row.doc_id: row.spans for row in pii.find_personal_data(df).collect()
    }
    assert (spans_by_id[0], spans_by_id[None]) == ([], [("email", 2, 7)])
    assert pii.redact(pii.find_personal_data(documents(spark, []))).collect() == []
