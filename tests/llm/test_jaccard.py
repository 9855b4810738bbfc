"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st

from boxsieve.frames import create_local_df
from boxsieve.llm import jaccard, queries, statements
from boxsieve.llm.components import find_connected_components
from boxsieve.storage import ScratchDir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    generate_text,
    run_reference_sql,
    words_of,
)


def build_shingle_set(text):
    words = words_of((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def compute_expected_pairs(rows):
    shingle_sets = [
        (id_, build_shingle_set(text)) for id_, text in rows if id_ is not None
    ]
    return {
        (min(i, j), max(i, j), len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a and i != j and 100 * len(a & b) >= 75 * len(a | b)
    }


def classes(rows):
    root_by_id = {id_: id_ for id_, _ in rows}
    for a, b, *_ in compute_expected_pairs(rows):
        low, high = sorted((root_by_id[a], root_by_id[b]))
        root_by_id = {
            id_: low if root == high else root for id_, root in root_by_id.items()
        }
    return Counter(
        (id_, len(build_shingle_set(text)), root_by_id[id_]) for id_, text in rows
    )


@pytest.fixture
def rows(monkeypatch):
    """Return groups of text variants that straddle the similarity threshold and span multiple tiles."""
    monkeypatch.setattr(jaccard, "TILE_SETS", 4)
    monkeypatch.setattr(jaccard, "CROSSING_WIDTH", 1)
    monkeypatch.setattr(jaccard, "PORTION_TILES", 2)
    monkeypatch.setattr(jaccard, "N_PIVOTS", 0)
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS)
    for group_index in range(6):
        variants = [generate_text(group_index, 30 + 25 * group_index).split()]
        for variant_index in range(35):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"edit{variant_index}"
            variants.append(words[: len(words) - rng.choice([0, 0, len(words) // 5])])
        texts += map(" ".join, variants)
    boundary_words = generate_text(50, 44).split()
    long_text = generate_text(51, 40_000)
    texts += [
        *map(" ".join, [boundary_words, boundary_words[:34], boundary_words[-33:]]),
        long_text,
        long_text.upper()[900:],
    ]
    ids = rng.sample(range(-100, 2**40), len(texts))
    return [*zip(ids, texts), (None, long_text), (ids[20], texts[20])]


def test_query_matches_reference_sql(spark, given):
    result_df = queries.near_duplicate_classes(spark, given.folder)
    assert row_multiset(result_df) == run_reference_sql(
        given, statements.NEAR_DUPLICATE_CLASSES_SQL
    )


def test_clusters_match_brute_force(spark, rows):
    assert any(
        (n_common, n_union) == (30, 40)
        for *_, n_common, n_union in compute_expected_pairs(rows)
    )
    assert row_multiset(
        jaccard.cluster_near_duplicates(documents(spark, rows))
    ) == classes(rows)


def test_finds_all_similar_pairs_between_distinct_shingle_sets(spark, rows):
    valid_rows = sorted(
        {row for row in rows if row[0] is not None and build_shingle_set(row[1])},
        reverse=True,
    )
    canonical_rows = {build_shingle_set(text): (id_, text) for id_, text in valid_rows}
    canonical_id_pairs = [
        (id_, canonical_rows[build_shingle_set(text)][0]) for id_, text in valid_rows
    ]
    result = jaccard.find_similar_pairs(documents(spark, rows))
    assert row_multiset(result.links) == Counter(
        compute_expected_pairs(canonical_rows.values())
    )
    assert row_multiset(result.copies) == Counter(
        (a, b) for a, b in canonical_id_pairs if a != b
    )
    degrees = Counter(
        id_ for pair in compute_expected_pairs(valid_rows) for id_ in pair[:2]
    )
    assert row_multiset(result.link_counts()) == Counter(degrees.items())


def test_work_is_linear_in_cluster_size(spark, monkeypatch):
    """One cluster holds a third of the rows; another third shares a passage but is below the threshold."""
    monkeypatch.setattr(jaccard, "PORTION_TILES", 3)
    base_text = generate_text(1, 150)
    passage = generate_text(2, 80)
    texts = [f"{base_text} mark{n}" for n in range(1500)]
    texts += [f"{passage} {generate_text(n, 22)}" for n in range(3, 1503)]
    texts += [generate_text(n, 30) for n in range(2000, 3500)]
    with ScratchDir(spark) as scratch:
        join = jaccard._SimilarityJoin(
            documents(spark, enumerate(texts)), 75, 5, scratch
        )
        tile_sizes = row_multiset(
            jaccard._assign_initial_tiles(join.members), "hub", "band", "tile"
        )
        assert (
            tile_sizes.total() < 2 * 1500
            and max(tile_sizes.values()) < 2 * jaccard.TILE_SETS
        )
        assert (
            max(
                row_multiset(
                    jaccard._assign_initial_tiles(join.members),
                    "hub",
                    "doc_id",
                    "portion",
                ).values()
            )
            == 3
        )
        assert row_multiset(join.roots()) == Counter((n, 0) for n in range(1, 1500))


def test_fetches_shingle_sets_only_for_screened_pairs_of_templated_documents(spark):
    """Each shingle occurs in at least a quarter of the documents, so prefix filtering prunes poorly."""
    rng = random.Random(3)
    fields = [generate_text(n, 4, 10**6) for n in range(40)]
    rows = [
        (n, " ".join(f"{field} {rng.choice(['yes', 'no'])}" for field in fields))
        for n in range(2000)
    ]
    rows.append((2000, rows[0][1].replace("yes", "no", 2)))
    shingle_sets = [build_shingle_set(text) for _, text in rows]
    all_shingles = sorted(frozenset().union(*shingle_sets))
    incidence_matrix = np.array(
        [
            [shingle in doc_shingles for shingle in all_shingles]
            for doc_shingles in shingle_sets
        ],
        np.float32,
    )
    n_common = incidence_matrix @ incidence_matrix.T
    similarity = np.triu(n_common / (2 * len(shingle_sets[0]) - n_common), 1)
    with ScratchDir(spark) as scratch:
        join = jaccard._SimilarityJoin(documents(spark, rows), 75, 5, scratch)
        tiles = jaccard._build_cross_label_tiles(
            join.members.selectExpr("*", "doc_id AS label"), scratch
        )
        assert join.screen(tiles).count() <= 2 * (similarity >= 0.7).sum() < 200
        similar_pairs = row_multiset(
            join.compare(tiles, every_link=True), "doc_a", "doc_b"
        )
    assert (
        similar_pairs
        == Counter(map(tuple, np.argwhere(similarity >= 0.75).tolist()))
        != Counter()
    )


def test_handles_empty_table(spark):
    empty_df = documents(spark, [])
    result_df = jaccard.drop_near_duplicates(empty_df)
    assert (result_df.columns, result_df.count()) == (empty_df.columns, 0)


def test_finds_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(2).sample(range(20), 20)
    star_edges = [(900, n) for n in range(100, 400)]
    edges = [*pairwise(path_nodes), *star_edges, (50, 50), (None, 3), (101, 900)]
    with ScratchDir(spark) as scratch:
        roots_df = find_connected_components(
            create_local_df(spark, edges, "a long, b long"), scratch
        )
        expected = dict.fromkeys(range(1, 20), 0) | dict.fromkeys(
            [*range(101, 400), 900], 100
        )
        assert row_multiset(roots_df) == Counter(expected.items())


@for_all(*[st.sets(st.integers(0, 3000), min_size=1)] * 2)
def test_bitmap_hamming_distance_is_lower_bound_on_symmetric_difference(a, b):
    bitmap_a, bitmap_b = jaccard.fold_bitmaps(
        [jaccard.build_bitmap(np.array([*s], np.uint64)) for s in (a, b)]
    )
    assert np.bitwise_count(bitmap_a ^ bitmap_b).sum() <= len(a ^ b)
