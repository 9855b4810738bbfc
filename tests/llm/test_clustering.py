"""Test k-means with heap-ordered bounds against Lloyd's algorithm, which rescans every vector."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException

from boxsieve.frames import create_local_df
from boxsieve.llm import clustering, queries, statements
from boxsieve.storage import ScratchDir
from tests.llm.corpus import (
    row_multiset,
    get_executed_plan,
    run_reference_sql,
    table_rows,
    with_clashing_columns,
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(rows, n_components, n_clusters=16, n_rounds=3):
    """Return ``(vec_id, cluster, distance)`` for each valid row, and the final centroids."""
    quantized = [
        (id_, [math.floor(64 * x) for x in vector])
        for id_, vector in rows
        if vector
        and len(vector) == n_components
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    sorted_by_hash = sorted(
        ("z" if id_ is None else sha256(f"1:{id_}"), vector)
        for id_, vector in quantized
    )
    centroids = [vector for _, vector in sorted_by_hash[:n_clusters]]

    def find_nearest_centroid(vector):
        squared_distances = [
            sum((x - y) ** 2 for x, y in zip(vector, centroid))
            for centroid in centroids
        ]
        return squared_distances.index(min(squared_distances)), min(squared_distances)

    for _ in range(n_rounds):
        labels = [find_nearest_centroid(vector)[0] for _, vector in quantized]
        for cluster in set(labels):
            members = [
                vector
                for (_, vector), label in zip(quantized, labels)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return [
        (id_, *find_nearest_centroid(vector)) for id_, vector in quantized
    ], centroids


def run_clustering(spark, rows, n_components, n_clusters=16, n_rounds=3):
    df = create_local_df(spark, rows, "vec_id long, embedding array<double>").coalesce(
        3
    )
    vectors = clustering.quantize(with_clashing_columns(df), n_components)
    centroids = clustering.init_centroids(vectors, n_clusters)
    return clustering.cluster_vectors(vectors, centroids, n_rounds)


def assert_matches_reference_kmeans(spark, *args):
    result, (assignments, centroids) = run_clustering(spark, *args), reference_kmeans(
        *args
    )
    assert row_multiset(result.assignments) == Counter(assignments)
    for cluster, centroid, n_vectors, inertia in result.clusters.collect():
        distances = [distance for _, label, distance in assignments if label == cluster]
        assert (centroid, n_vectors, inertia) == (
            centroids[cluster],
            len(distances),
            sum(distances),
        )
    assert result.clusters.count() == len(centroids)
    return result


def test_query_matches_lloyds_algorithm(spark, larger, given_dirty):
    for tables in larger, *given_dirty:
        assignments, centroids = reference_kmeans(
            table_rows(tables, "embeddings", "vec_id", "embedding"), 64
        )
        inertia = Counter()
        for _, cluster, distance in assignments:
            inertia[cluster] += distance
        digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
        expected = Counter(
            (
                id_,
                cluster,
                distance,
                inertia[cluster],
                inertia.total(),
                digests[cluster],
            )
            for id_, cluster, distance in assignments
        )
        result_df = queries.embedding_clusters(spark, tables.folder)
        assert expected and row_multiset(result_df) == expected == run_reference_sql(
            tables, statements.EMBEDDING_CLUSTERS_SQL
        )
        assert [dtype for _, dtype in result_df.dtypes] == [
            "bigint",
            "int",
            *["bigint"] * 3,
            "string",
        ]


def test_rescans_only_vectors_with_expired_bounds(spark, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_RUNS", 3)
    rng = random.Random(1)
    centers = [[rng.uniform(-9, 9) for _ in range(3)] for _ in range(7)]
    rows = [(n, [rng.gauss(x, 1.5) for x in centers[n % 7]]) for n in range(3000)]
    n_scanned = assert_matches_reference_kmeans(spark, rows, 3, 8, 9).n_scanned
    assert len(n_scanned) > 5 and n_scanned[0] == 3000 and n_scanned[-1] < 600


def test_handles_ties_and_heavily_duplicated_vector(spark):
    rng = random.Random(2)
    grid = [[rng.randrange(-4, 4) / 64 for _ in range(2)] for _ in range(400)]
    assert_matches_reference_kmeans(
        spark, list(enumerate(grid + grid[:1] * 200)), 2, 12, 4
    )


@pytest.mark.parametrize("n_clusters", [1, 3, 16])
def test_handles_edge_case_rows(spark, n_clusters):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
    ]
    valid_vectors = [
        [-0.0, 0.0],
        [-1e-9, 1e-9],
        [-1.5, 2.5],
        [7e6, -7e6],
        [7e6 + 1 / 64, -7e6],
    ]
    rows = [
        *enumerate(invalid_vectors + valid_vectors),
        (9, [-1.5, 2.5]),
        (9, [0.5, 0.5]),
        (None, [3.0, 3.0]),
    ]
    assert_matches_reference_kmeans(spark, rows, 2, n_clusters)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_valid_vectors(spark, rows):
    result = assert_matches_reference_kmeans(spark, rows, 2)
    assert result.assignments.columns == ["vec_id", "cluster", "distance"]


def test_raises_on_distance_overflow(spark):
    with pytest.raises(PythonException, match="too long for exact distances"):
        run_clustering(spark, [(1, [0.0]), (2, [1e30])], 1)


def test_heap_pop_pushes_predicate_down_to_stored_runs(spark):
    rows = [(0, 0.5), (0, 1.0), (0, 1.5), (1, 1.5), (1, 2.5)]
    with ScratchDir(spark) as scratch:
        heaps = clustering._ExternalHeaps(scratch)
        heaps.push(create_local_df(spark, rows, "cluster int, expiry double"))
        expired_df = heaps.pop(np.array([1.0, 2.0]))
        assert row_multiset(expired_df) == Counter([(0, 0.5), (0, 1.0), (1, 1.5)])
        assert row_multiset(heaps.entries()) == Counter([(0, 1.5), (1, 2.5)])
        assert "LessThanOrEqual(expiry,2.0)" in get_executed_plan(expired_df)
