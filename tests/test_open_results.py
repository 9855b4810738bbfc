"""Test queries with more than one valid result against their guaranteed bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxsieve.operators.neighbors import nearest_neighbors
from boxsieve.operators.sampling import estimate_information, estimate_relevance
from boxsieve.plans.classify import classify_held_out
from boxsieve.queries import evaluation, inputs, measures, swaps
from boxsieve.queries.tables import load_matrix_dataset
from boxsieve.storage import ScratchDir
from tests import worked_example
from tests.expected import BruteForce, assert_rows_equal, collect_rows
from tests.model import ReferenceModel

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["larger", "odd", "empty"], indirect=True
)


@pytest.fixture(scope="module")
def many_objects(spark):
    """Return a dataset three times the sample size, sorted by class, and its reference model."""
    rng = np.random.default_rng(3)
    labels = np.repeat([0, 1, 2], 10_000)
    columns = {
        f: (rng.uniform(size=len(labels)) + labels * f / 5).tolist() for f in (1, 2, 3)
    }
    columns[4] = [1.0] * len(labels)
    return worked_example.as_wide(spark, labels.tolist(), columns), ReferenceModel(
        labels, columns
    )


def assert_relevance_estimates(estimates_df, model):
    rows = collect_rows(estimates_df)
    assert sorted(feature for feature, *_ in rows) == model.features
    for feature, estimate, n_sampled in rows:
        expected = model.dependency([feature])
        assert estimate == pytest.approx(expected, abs=0.03 if expected else 0)
        assert n_sampled == min(model.n, 10_000)


def assert_information_estimates(estimates_df, model, subsets):
    rows = collect_rows(estimates_df)
    assert sorted(name for name, *_ in rows) == sorted(subsets)
    for name, dependency, information, n_sampled in rows:
        expected = model.information(subsets[name])
        assert dependency == pytest.approx(model.dependency(subsets[name]), abs=0.03)
        assert information == pytest.approx(expected, abs=0.1 * expected + 0.003)
        assert n_sampled == min(model.n, 10_000)


@parametrize_datasets
def test_sampled_estimates(spark, tables):
    assert_relevance_estimates(
        measures.approx_feature_relevance(spark, tables.folder), tables.long
    )
    estimates_df = measures.approx_boundary_information(spark, tables.folder)
    assert_information_estimates(estimates_df, tables.long, tables.subsets)


def test_downsampled_estimates_are_accurate_and_independent_of_partitioning(
    many_objects,
):
    data, model = many_objects
    repartitioned = data.with_rows(data.frame.repartition(3))
    subsets = {"weak": frozenset([1, 4]), "strong": frozenset([2, 3])}
    relevance_df = estimate_relevance(data)
    information_df = estimate_information(data, subsets)
    assert_relevance_estimates(relevance_df, model)
    assert_information_estimates(information_df, model, subsets)
    assert_rows_equal(estimate_relevance(repartitioned), collect_rows(relevance_df))
    assert_rows_equal(
        estimate_information(repartitioned, subsets), collect_rows(information_df)
    )


def test_estimates_match_for_raw_and_materialized_rows(spark):
    raw = worked_example.as_long(spark)
    subsets = {"pair": frozenset([2, 4])}
    with ScratchDir(spark) as scratch:
        materialized = raw.cleaned(scratch)
        assert_rows_equal(
            estimate_relevance(materialized, 5),
            collect_rows(estimate_relevance(raw, 5)),
        )
        expected = collect_rows(estimate_information(raw, subsets, 5))
        assert_rows_equal(estimate_information(materialized, subsets, 5), expected)


@parametrize_datasets
def test_feature_profile(spark, tables):
    expected_rows = tables.sql("""
        SELECT feature_id, count(*), min(finite), max(finite),
               count(DISTINCT object_id), count(DISTINCT finite)
        FROM (SELECT *, if(isfinite(value), value, NULL) AS finite FROM feature_cells)
        WHERE feature_id IS NOT NULL GROUP BY 1 ORDER BY 1""")
    profile = sorted(collect_rows(inputs.approx_feature_profile(spark, tables.folder)))
    for actual, expected in zip(profile, expected_rows, strict=True):
        assert actual[:4] == expected[:4]
        for estimate, count in zip(actual[4:], expected[4:]):
            assert abs(estimate - count) <= (0.05 * count + 2 if count else 0)


@parametrize_datasets
def test_trimmed_intervals(spark, tables):
    model = tables.matrix
    rows = collect_rows(inputs.approx_trimmed_intervals(spark, tables.folder))
    assert len(rows) == sum(
        np.isfinite(model.ranges(f)[0]).sum() for f in model.features
    )
    for feature, label, n_values, lo, hi, *trimmed_bounds in rows:
        class_values = model.columns[feature][model.own == model.classes.index(label)]
        values = sorted(class_values[~np.isnan(class_values)])
        assert (n_values, lo, hi) == (len(values), values[0], values[-1])
        for quantile, value in zip((0.01, 0.99), trimmed_bounds):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert (
                min(abs(rank - quantile * n_values) for rank in ranks)
                <= 0.002 * n_values + 1
            )


@parametrize_datasets
def test_largest_redundant_subset(spark, tables):
    model = tables.long
    rows = collect_rows(swaps.largest_redundant_subset(spark, tables.folder))
    results_by_trial = {trial_id: rest for trial_id, *rest in rows}
    assert len(results_by_trial) == len(tables.trials)
    for trial_id, members, candidate, _ in tables.trials:
        n_largest, redundant_csv, n_greedy = results_by_trial[trial_id]
        redundant = {int(feature) for feature in redundant_csv.split(",") if feature}
        combined = members | {candidate}
        assert len(redundant) == n_largest and redundant <= members - {candidate}
        assert model.positives(combined - redundant) == model.positives(combined)
        assert n_greedy == len(model.redundant(members, candidate))
        for larger_subset in combinations(members - {candidate}, n_largest + 1):
            assert model.positives(
                combined.difference(larger_subset)
            ) < model.positives(combined)


@parametrize_datasets
def test_classifier_predicts_every_held_out_object(spark, tables):
    model = tables.matrix
    training = model.part([object_id % 5 != 0 for object_id in model.ids])
    n_features = len(training.select()[0])
    rows = collect_rows(evaluation.classifier_on_selection(spark, tables.folder))
    objects = zip(model.ids, model.labels)
    held_out = [
        (object_id, label, n_features)
        for object_id, label in objects
        if object_id % 5 == 0
    ]
    assert_rows_equal([row[:3] for row in rows], held_out)
    assert {predicted for *_, predicted in rows} <= set(training.classes)
    if training.n >= 1000:
        baseline_scores = {
            row[:2]: row[-1] for row in BruteForce(tables).nearest_center_validation()
        }
        accuracy = np.mean([label == predicted for _, label, _, predicted in rows])
        assert accuracy >= baseline_scores[0, "selected"] - 0.03


def test_held_out_labels_do_not_leak_into_predictions(spark, given, tmp_path):
    data = load_matrix_dataset(spark, given.folder)
    scrambled_label = F.expr("if(object_id % 5 = 0, reverse(label), label)")
    baseline_df = classify_held_out(data, str(tmp_path / "first"))
    scrambled_df = classify_held_out(
        data.with_rows(data.frame.withColumn("label", scrambled_label)),
        str(tmp_path / "second"),
    )
    assert_rows_equal(
        scrambled_df.drop("label"), collect_rows(baseline_df.drop("label"))
    )


def assert_neighbor_accuracy(neighbors_df, ids, model, features):
    rows = collect_rows(neighbors_df)
    if not features:
        assert not rows
        return
    points = np.column_stack([model.columns[feature] for feature in features])
    is_complete = ~np.isnan(points).any(axis=1)
    has_variance = np.ptp(points[is_complete], axis=0) > 0
    points = points[:, has_variance] / points[is_complete][:, has_variance].std(axis=0)
    index_by_id = {
        object_id: index for index, object_id in enumerate(ids) if is_complete[index]
    }
    assert sorted(object_id for object_id, *_ in rows) == sorted(index_by_id)
    for object_id, label, neighbor_id, neighbor_label, dist2 in rows:
        assert object_id != neighbor_id
        assert (label, neighbor_label) == (
            model.labels[index_by_id[object_id]],
            model.labels[index_by_id[neighbor_id]],
        )
        deltas = points[index_by_id[object_id]] - points[index_by_id[neighbor_id]]
        assert np.isclose(dist2, deltas @ deltas, atol=1e-15)
    within_tolerance = []
    for object_id, *_, dist2 in rows[:: 1 + len(rows) // 1000]:
        squared_distances = (
            (points[is_complete] - points[index_by_id[object_id]]) ** 2
        ).sum(axis=1)
        within_tolerance.append(dist2 <= 1.5 * np.partition(squared_distances, 1)[1])
    assert np.mean(within_tolerance) >= 0.9


@parametrize_datasets
def test_approximate_neighbors_are_within_tolerance(spark, tables):
    neighbors_df = evaluation.neighbor_validation(spark, tables.folder)
    assert_neighbor_accuracy(
        neighbors_df, tables.matrix.ids, tables.matrix, tables.matrix.select()[0]
    )


@pytest.mark.parametrize("n_objects, n_features", [(2, 1), (3, 4), (30_000, 10)])
def test_neighbors_with_one_third_duplicate_points(spark, n_objects, n_features):
    points = np.random.default_rng(1).normal(size=(n_objects, n_features))
    points[: n_objects // 3] = points[0]
    columns = dict(enumerate([*points.T.tolist(), [4.0] * n_objects], start=1))
    labels = [index % 3 for index in range(n_objects)]
    neighbors_df = nearest_neighbors(
        worked_example.as_wide(spark, labels, columns), list(columns)
    )
    assert_neighbor_accuracy(
        neighbors_df,
        range(1, n_objects + 1),
        ReferenceModel(labels, columns),
        list(columns),
    )


def test_neighbors_are_independent_of_partitioning(spark):
    columns = dict(
        enumerate(np.random.default_rng(2).integers(0, 30, (6, 12_000)).tolist(), 1)
    )

    def collect_neighbors(n_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        data = worked_example.as_wide(session, [0] * 12_000, columns)
        neighbors_df = nearest_neighbors(
            data.with_rows(data.frame.repartition(n_partitions)), columns
        )
        return sorted(collect_rows(neighbors_df.select("object_id", "neighbor_id")))

    assert collect_neighbors(1) == collect_neighbors(8)
