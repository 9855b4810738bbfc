"""Tests for the token store: round trips against ``tokenizers``, layout and selective reads."""

from __future__ import annotations

import struct
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from boxsieve.llm import queries, token_store
from boxsieve.llm.token_store import StorageLayout, write_token_store
from boxsieve.llm.lexicon import WordTokenCache
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    get_executed_plan,
    generate_text,
    table_rows,
)

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
TEXTS = [*EDGE_CASE_TEXTS, generate_text(0, 30_000)]
TEXTS += ["ΟΔΟΣ a<|endoftext|>b ́it's", "a.b c.) d…. é, e!'s 1.2", ".x"]
TEXTS += [generate_text(seed, 100) for seed in range(1, 300)]
ROWS = [(None, "no id"), (-1, "again"), (-1, "again"), (-1, "later"), *enumerate(TEXTS)]


def build_expected_token_stream(rows, tokenizer_name):
    tokenizer = Tokenizer.from_file(str(queries.get_tokenizer_path(tokenizer_name)))
    offset = 0
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        yield doc_id, offset, len(token_ids), token_ids
        offset += len(token_ids)


def collect_sorted_by_offset(df):
    return sorted(map(tuple, df.collect()), key=lambda row: row[1])


def test_query_checksums(spark, given):
    rows = sorted(table_rows(given, "documents", "doc_id", "text"))
    expected = Counter(
        (doc_id, offset, n_tokens, zlib.crc32(struct.pack(f"<{n_tokens}I", *token_ids)))
        for doc_id, offset, n_tokens, token_ids in build_expected_token_stream(
            rows, queries.WORD_TOKENIZER
        )
    )
    assert row_multiset(queries.token_store_round_trip(spark, given.folder)) == expected


@pytest.mark.parametrize(
    "file, by_word, encoding, encoded_as",
    [
        (queries.WORD_TOKENIZER, True, "dictionary", "RLE_DICTIONARY"),
        (BYTE_TOKENIZER_FILE, False, "delta", "DELTA_BINARY_PACKED"),
    ],
)
def test_edge_case_rows_round_trip_across_shards(
    spark, tmp_path, file, by_word, encoding, encoded_as
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    layout = StorageLayout(
        encoding, row_group_bytes=16 << 10, page_bytes=64 << 10, page_rows=64
    )
    df = documents(session, ROWS[::-1])
    tokenizer_path = queries.get_tokenizer_path(file)
    store = write_token_store(df, str(tmp_path), tokenizer_path, 1, by_word, layout)
    expected = list(build_expected_token_stream(ROWS, file))
    assert collect_sorted_by_offset(store.documents()) == expected

    all_tokens = [token for *_, token_ids in expected for token in token_ids]
    for start, stop in (3, len(all_tokens) - 5), (len(all_tokens), len(all_tokens) + 9):
        range_rows = collect_sorted_by_offset(store.stretch(start, stop))
        assert [
            token for *_, token_ids in range_rows for token in token_ids
        ] == all_tokens[start:stop]
    assert "token_ids" not in get_executed_plan(store.metadata())
    assert "EqualTo(doc_id,7)" in get_executed_plan(
        store.documents().filter("doc_id = 7")
    )

    footers = [
        pq.read_metadata(path) for path in (tmp_path / "documents").glob("*.parquet")
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert len(row_groups) > len(footers) == 3
    assert all(group.column(1).has_column_index for group in row_groups)
    assert all(group.column(4).has_offset_index for group in row_groups)
    assert any(encoded_as in group.column(4).encodings for group in row_groups)


@pytest.mark.parametrize("memo_bytes", [token_store.MEMO_BYTES, 2000])
def test_word_cache_preserves_token_ids(word_tokenizer, memo_bytes):
    tokenizer = word_tokenizer
    cache = WordTokenCache(memo_bytes)
    for text in filter(None, TEXTS[:40] * 2):
        (token_ids,) = token_store._encode_by_word(
            tokenizer, pa.array([text]), cache
        ).to_pylist()
        assert token_ids == tokenizer.encode(text, add_special_tokens=False).ids
    assert 0 < cache.n_bytes <= memo_bytes


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(str(queries.get_tokenizer_path(queries.WORD_TOKENIZER)))


@settings(max_examples=500, deadline=None)
@for_all(
    st.lists(
        st.text(" \n'.,!#)sAbÉßÿ×÷ªİΣ1\u0301\u00a0\u2026漢") | st.text(), min_size=1
    )
)
def test_encode_by_word_matches_full_text_encoding(word_tokenizer, texts):
    expected = [
        word_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    actual = token_store._encode_by_word(
        word_tokenizer, pa.array(texts), WordTokenCache(0)
    )
    assert actual.to_pylist() == expected


def test_encode_by_word_rejects_incompatible_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="white space"):
        tokenizer_path = queries.get_tokenizer_path(BYTE_TOKENIZER_FILE)
        write_token_store(
            documents(spark, []), str(tmp_path), tokenizer_path, 1, by_word=True
        )


def test_empty_table(spark, tmp_path):
    tokenizer_path = queries.get_tokenizer_path(queries.WORD_TOKENIZER)
    assert (
        write_token_store(documents(spark, []), str(tmp_path), tokenizer_path, 1)
        .documents()
        .count()
        == 0
    )
