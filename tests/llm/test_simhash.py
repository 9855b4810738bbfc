"""Tests for SimHash fingerprints and similar pairs against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from boxsieve.frames import create_local_df
from boxsieve.llm import queries, simhash
from boxsieve.storage import ScratchDir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    make_near_duplicates,
    documents,
    generate_text,
    table_rows,
    words_of,
)


def signed(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    words = words_of((text or "").encode().lower().decode())
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    majority_bits = (
        "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
    )
    return int("".join(majority_bits) or "0", 2)


def classes(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    components = {fp: {fp} for fp in fingerprints}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= 2 and components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[a], components[a])
    for (doc_id, _), doc_fp in zip(rows, fingerprints):
        member_ids = (
            other_id
            for (other_id, _), fp in zip(rows, fingerprints)
            if fp in components[doc_fp]
        )
        yield doc_id, doc_fp, min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        )


def generate_similar_fingerprints(seed, size, n_bits):
    """Generate distinct near-duplicate fingerprints that vary in at most ``n_bits`` positions."""
    rng = random.Random(seed)
    base_fp = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), n_bits)
    flip_masks = rng.sample(range(1 << n_bits), size)
    return [
        base_fp ^ sum((mask >> i & 1) << bit for i, bit in enumerate(variable_bits))
        for mask in flip_masks
    ]


def make_fingerprint_df(spark, fingerprints):
    return create_local_df(
        spark, [(fp and signed(fp),) for fp in fingerprints], "fingerprint long"
    )


def test_query_matches_brute_force(spark, larger, given_dirty):
    for tables in larger, *given_dirty:
        rows = table_rows(tables, "documents", "doc_id", "text")
        expected = Counter(
            (doc_id, f"{fp:016x}", component_id)
            for doc_id, fp, component_id in classes(rows)
        )
        assert any(doc_id != component_id for doc_id, _, component_id in expected)
        assert row_multiset(queries.simhash_classes(spark, tables.folder)) == expected


def test_clusters_edge_cases_and_transitive_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_SIZE", 8)
    long_text = generate_text(1, 40_000)
    padding = " " * 70_000
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a tied vote here",
        long_text,
        long_text.upper(),
        f"a{padding}b{padding}c d",
    ]
    texts += make_near_duplicates(generate_text(2, 300), 150, 1)
    rows = [
        *enumerate(texts, 5),
        (None, texts[-1]),
        (None, "no id"),
        (8, "one"),
        (8, "two"),
    ]
    expected = Counter(
        (doc_id, signed(fp), component_id) for doc_id, fp, component_id in classes(rows)
    )
    assert (
        row_multiset(simhash.near_duplicate_classes(documents(spark, rows))) == expected
    )


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_finds_all_similar_pairs_in_oversized_groups(spark, monkeypatch, radius):
    monkeypatch.setattr(simhash, "BUCKET_SIZE", 100)
    monkeypatch.setattr(simhash, "MAX_GROUP_SIZE", 100)
    fingerprints = [
        0,
        3,
        1 << 63,
        2**64 - 1,
        2**63 - 1,
        *generate_similar_fingerprints(1, 600, 14),
        *generate_similar_fingerprints(2, 60, 40),
    ]
    expected = Counter(
        (*sorted(map(signed, pair)), distance)
        for pair in combinations(fingerprints, 2)
        if (distance := (pair[0] ^ pair[1]).bit_count()) <= radius
    )
    assert (
        row_multiset(
            simhash.find_similar_fingerprints(
                make_fingerprint_df(spark, [*fingerprints, 3, None]), radius
            )
        )
        == expected
    )


def test_splits_large_cluster_into_bounded_buckets(spark):
    fingerprints = generate_similar_fingerprints(3, 100_000, 18)
    with ScratchDir(spark) as scratch:
        buckets_df = simhash._assign_buckets(
            scratch.write(make_fingerprint_df(spark, fingerprints)), 2, scratch
        )
        sizes = [size for _, size in buckets_df.groupBy("bucket").count().collect()]
    assert max(sizes) < 5 * simhash.MAX_GROUP_SIZE and sum(sizes) < 10 * len(
        fingerprints
    )


def test_skips_tile_pairs_with_distant_popcounts():
    fingerprints = np.array([(1 << n) - 1 for n in (1, 2, 3, 4, 30, 30, 33)], np.uint64)
    starts = [
        (left.start, right.start)
        for left, right in simhash.iter_tile_pairs(fingerprints, 2)
    ]
    close_pairs = [(a, b) for a in range(4) for b in range(a, min(a + 3, 4))]
    assert starts == [*close_pairs, (4, 4), (6, 6)]


def test_empty_table(spark):
    result_df = simhash.near_duplicate_classes(documents(spark, []))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "fingerprint", "component_id"],
        0,
    )
