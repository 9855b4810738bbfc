"""Test the prefix-table BPE encoder against tiktoken."""

from __future__ import annotations

import hashlib
import struct
from collections import Counter

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from boxsieve.frames import create_local_df
from boxsieve.llm import bpe, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    get_executed_plan,
    generate_text,
    table_rows,
)

TEXTS = st.text("abc  \n'ls1é😀", max_size=20)


def make_tiktoken_encoder(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(queries.get_tokenizer_path(queries.BYTE_RANKS))


def test_query_digests_match_tiktoken(spark, given, vocabulary):
    encode = make_tiktoken_encoder(vocabulary)
    expected = Counter()
    for doc_id, text in table_rows(given, "documents", "doc_id", "text"):
        token_ids = encode(text)
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        digests = (hashlib.sha256(data).hexdigest() for data in (packed, text.encode()))
        expected[(doc_id, len(token_ids), *digests)] += 1
    assert row_multiset(queries.bpe_round_trip(spark, given.folder)) == expected


def test_edge_case_rows_round_trip(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "BATCH_IDS", 1000)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> they'll   go\n\n ",
        " " * 3000,
        generate_text(1, 100_000),
    ]
    df = documents(spark, [*enumerate(texts), (None, "one"), (3, "one")])
    decoded_df = bpe.decode(bpe.encode(df, vocabulary), vocabulary)
    encode = make_tiktoken_encoder(vocabulary)
    actual = [
        (row.text or "", row.token_ids, row.decoded) for row in decoded_df.collect()
    ]
    assert len(actual) == len(texts) + 2
    assert actual == [(text, encode(text), text.encode()) for text, _, _ in actual]
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_encode_verified_evaluates_udf_once(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "BATCH_IDS", 1000)
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 5000)]
    df = documents(spark, [*enumerate(texts), (None, "one"), (3, "one")])
    encoded_df = bpe.encode_verified(df.withColumn("round_trips", F.lit(0)), vocabulary)
    assert get_executed_plan(encoded_df).count("there_and_back(") == 1
    encode = make_tiktoken_encoder(vocabulary)
    actual = [(row.token_ids, row.round_trips) for row in encoded_df.collect()]
    assert actual == [(encode(text or ""), True) for text in [*texts, "one", "one"]]
    assert bpe.encode_verified(documents(spark, []), vocabulary).collect() == []


@settings(max_examples=400, deadline=None)
@for_all(
    st.lists(st.text("abc ", min_size=2, max_size=4), unique=True, min_size=10),
    *[TEXTS] * 4,
)
def test_matches_tiktoken_for_arbitrary_ranks_and_edits(
    tokens, prefix, old_span, new_span, suffix
):
    """Ranks do not follow a training merge order, and some tokens are unreachable by merges."""
    ranked_tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    vocabulary = bpe.Vocabulary(
        {token: rank for rank, token in enumerate(ranked_tokens)}
    )
    coder = bpe.PrefixCoder(vocabulary)
    encode = make_tiktoken_encoder(vocabulary)
    prefix += "".join(tokens[:6])
    old_text = prefix + old_span + suffix
    text = prefix + new_span + suffix
    assert coder.encode(pa.array([text])).to_pylist() == [encode(text)]
    table = coder.table(text, old_text, coder.table(old_text))
    assert table == coder.table(text) and list(coder.read_back(table)) == encode(text)


def test_full_caches_preserve_token_ids_and_respect_size_limits(
    vocabulary, monkeypatch
):
    monkeypatch.setattr(bpe, "MEMO_BYTES", 20_000)
    monkeypatch.setattr(bpe, "MEMO_PAIRS", 101)
    coder = bpe.PrefixCoder(vocabulary)
    encode = make_tiktoken_encoder(vocabulary)
    for seed in range(12):
        texts = ["", generate_text(seed, 300), "", generate_text(seed - 1, 50)]
        assert coder.encode(pa.array(texts)).to_pylist() == list(map(encode, texts))
    assert 10_000 < coder._lexicon.n_bytes <= 20_000 and len(coder._verdicts) == 101


def test_pretokenization_matches_tiktoken_for_all_letters_and_digits(vocabulary):
    """A contraction is its own piece after a letter or digit, but not an unassigned code point."""
    characters = regex.findall(r"[\p{L}\p{N}\s]", "".join(map(chr, range(0x110000))))
    text = "'s ".join(characters)
    coder = bpe.PrefixCoder(vocabulary)
    assert list(coder.read_back(coder.table(text))) == make_tiktoken_encoder(
        vocabulary
    )(text)


def test_edit_reencodes_only_the_changed_piece(vocabulary, monkeypatch):
    coder = bpe.PrefixCoder(vocabulary)
    old_text = f"{generate_text(1, 500)} understand {generate_text(2, 500)}"
    table = coder.table(old_text)
    original_piece_table = coder._piece_table
    calls = []
    monkeypatch.setattr(
        coder,
        "_piece_table",
        lambda *args: calls.append(args) or original_piece_table(*args),
    )
    coder.table(old_text.replace("understand", "understood"), old_text, table)
    assert [(piece, len(reused_prefix)) for piece, reused_prefix in calls] == [
        (" understood", 7)
    ]


def test_edit_resplits_only_neighbouring_words(vocabulary, monkeypatch):
    coder = bpe.PrefixCoder(vocabulary)
    old_text = f"{generate_text(1, 500)} we'l  \u3000é {generate_text(2, 500)}"
    texts = (
        old_text.replace("we'l ", "we'll"),
        old_text + "s and more",
        "So" + old_text,
        old_text,
    )
    table = coder.table(old_text)
    expected = [*map(coder.table, texts)]
    original_split = coder._split
    split_inputs = []
    monkeypatch.setattr(
        coder, "_split", lambda text: split_inputs.append(text) or original_split(text)
    )
    assert [coder.table(text, old_text, table) for text in texts] == expected
    assert max(map(len, split_inputs)) < 40


def test_edit_with_unbounded_lookahead_pattern(vocabulary):
    coder = bpe.PrefixCoder(bpe.Vocabulary(vocabulary.ranks, r" ?\w+(?=.*!)|."))
    old_text = "the long way home"
    text = "the long way home!"
    old_table = coder.table(old_text)
    assert coder.table(text, old_text, old_table) == coder.table(text)
    assert coder.table(text)[:3] != old_table[:3]


def test_append_text_with_stored_prefix_tables(spark, vocabulary):
    stored_df = bpe.with_prefix_tables(
        documents(spark, enumerate([*EDGE_CASE_TEXTS, "we'l"])), vocabulary
    )
    edited_rows = bpe.edit(
        stored_df, vocabulary, F.concat_ws("", "text", F.lit("l go"))
    ).collect()
    encode = make_tiktoken_encoder(vocabulary)
    assert all(
        row.text.endswith("l go") and row.token_ids == encode(row.text)
        for row in edited_rows
    )


def test_decode_accepts_null_and_rejects_unknown_ids(spark, vocabulary):
    def decode(token_ids):
        return bpe.decode(
            create_local_df(spark, [(token_ids,)], "token_ids array<int>"), vocabulary
        ).first()

    assert decode(None).decoded == b""
    with pytest.raises(PythonException):
        decode([len(vocabulary.ranks)])
