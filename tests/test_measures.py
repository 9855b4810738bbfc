"""Tests for masks, distances and scores on tables small enough to verify by hand."""

from __future__ import annotations

import statistics as exact

import numpy as np
import pytest

from boxsieve.frames import create_local_df
from boxsieve.functions.means import mean_from_part_sums, split_into_parts
from boxsieve.operators import dependency, distances, information, masks, statistics
from boxsieve.operators.working import WorkingTable
from boxsieve.storage import CommitLog
from tests import worked_example
from tests.expected import assert_rows_equal, collect_rows

PAIR_SUBSETS = {"pair": frozenset([2, 4])}


def collect_values_by_object(df, column):
    return [
        value for _, value in sorted(collect_rows(df.selectExpr("object_id", column)))
    ]


@pytest.fixture(
    params=[worked_example.as_long, worked_example.as_wide], ids=["long", "wide"]
)
def data(spark, request):
    return request.param(spark)


def test_ranges_and_centers(data):
    expected = [
        (2, 0, 4, 3.0, 6.0, 4.25),
        (2, 1, 4, 6.0, 9.0, 8.25),
        (2, 2, 4, 3.0, 7.0, 5.0),
    ]
    assert_rows_equal(statistics.class_statistics(data.cells([2])), expected)


def test_masks_and_regions(data):
    feature_masks_df = masks.hypercuboid_masks(data, [2])
    subset_masks_df = masks.subset_masks(data, [2, 4])
    assert collect_values_by_object(feature_masks_df, "mask[0]") == [
        7,
        5,
        5,
        5,
        2,
        2,
        7,
        2,
        7,
        6,
        5,
        5,
    ]
    assert collect_values_by_object(subset_masks_df, "mask[0]") == [
        1,
        1,
        5,
        1,
        2,
        2,
        7,
        2,
        6,
        6,
        5,
        5,
    ]
    assert collect_values_by_object(
        masks.positive_region(data, [2, 4]), "object_id + 0"
    ) == [1, 2, 4, 5, 6, 8]
    assert (
        collect_values_by_object(masks.boundary_region(data, []), "n_classes")
        == [3] * 12
    )


def test_feature_subset_scores(data):
    significance_df = dependency.feature_significance(data, PAIR_SUBSETS)
    assert_rows_equal(significance_df, [("pair", 2, 2, 2 / 12), ("pair", 4, 3, 3 / 12)])
    gains_df = dependency.candidate_gain(data, PAIR_SUBSETS).filter("gain > 0")
    assert_rows_equal(
        gains_df, [("pair", feature, 1.0, 6, 0.5) for feature in (9, 10, 11, 12)]
    )
    (score,) = collect_rows(information.boundary_information(data, PAIR_SUBSETS))
    assert score[1:] == pytest.approx((6, 0.191092), abs=1e-6)


def test_distances_and_membership(data):
    distances_df = distances.center_distances(data, [2, 4]).filter("object_id = 3")
    assert_rows_equal(
        distances_df.select("center_label", "dist2"),
        [(0, 3.125), (1, 18.625), (2, 1.0625)],
    )
    membership = collect_values_by_object(
        distances.class_membership(data, [2, 4]), "membership"
    )
    assert membership[2] == pytest.approx(0.243370, abs=1e-6)


def test_membership_of_objects_at_class_center(spark):
    data = worked_example.as_wide(spark, [0, 0, 0, 1, 1, 1], {1: [0, 1, 2, 1, 3, 5]})
    membership = collect_values_by_object(
        distances.class_membership(data, [1]), "membership"
    )
    assert membership == pytest.approx([0.9, 1, 0.5, 0, 1, 0.8])
    assert_rows_equal(
        information.boundary_information(data, {"one": frozenset([1])}),
        [("one", 3, 0.25)],
    )


def test_membership_at_class_center_is_robust_to_mean_rounding_error(spark):
    assert (0.1 + 0.2 + 0.3) / 3 != 0.2
    data = worked_example.as_wide(spark, [0, 0, 0, 1], {1: [0.1, 0.2, 0.3, 0.2]})
    membership = collect_values_by_object(
        distances.class_membership(data, [1]), "membership"
    )
    assert membership == pytest.approx([0.5] * 4)
    assert_rows_equal(
        information.boundary_information(data, {"one": frozenset([1])}),
        [("one", 2, 0.25)],
    )


def test_small_distances_are_preserved_with_very_wide_class_range(spark):
    data = worked_example.as_wide(
        spark, [0, 0, 0, 0, 1, 1], {1: [-1e13, 1e13, 3, -3, 4, 6]}
    )
    distances_df = distances.center_distances(data, [1]).filter("object_id = 6")
    assert_rows_equal(
        distances_df.select("center_label", "dist2"), [(0, 36.0), (1, 1.0)]
    )
    membership = collect_values_by_object(
        distances.class_membership(data, [1]), "membership"
    )
    assert membership[5] == pytest.approx(36 / 37)
    (score,) = collect_rows(
        information.boundary_information(data, {"one": frozenset([1])})
    )
    assert score[2] == pytest.approx(0.319, abs=1e-3)


def test_means_are_correctly_rounded_in_any_order(spark):
    values = np.random.default_rng(0).integers(-30, 30, (300, 40)) / 10
    expected = [exact.mean(row) for row in values.tolist()]
    assert (
        mean_from_part_sums(split_into_parts(values).sum(axis=2), 40).tolist()
        == expected
    )
    rows = [
        (feature, 0, value)
        for feature, row in enumerate(values.tolist())
        for value in row
    ]
    cells_df = create_local_df(
        spark, rows, "feature_id long, label int, value double"
    ).repartition(7)
    centers_df = statistics.class_centers(cells_df).select("feature_id", "center")
    assert sorted(collect_rows(centers_df)) == list(enumerate(expected))


def test_masks_support_thousands_of_classes(spark):
    labels = [n // 2 for n in range(8000)]
    data = worked_example.as_wide(
        spark, labels, {1: [(n + 1) // 2 for n in range(8000)]}
    )
    for value, mask in collect_rows(
        masks.hypercuboid_masks(data).select("value", "mask")
    ):
        bits = int.from_bytes(np.array(mask, "<i8").tobytes(), "little")
        assert bits == (3 << int(value) >> 1) % (1 << 4000)


@pytest.mark.parametrize("n_classes", [30, 63, 64, 65, 128, 130])
def test_each_class_maps_to_distinct_mask_bit(spark, n_classes):
    labels = list(range(n_classes))
    data = worked_example.as_wide(spark, labels, {1: labels, 2: [0] * n_classes})
    mask_text_df = masks.with_mask_text(data, masks.hypercuboid_masks(data))
    expected = [
        (label, 1, "0" * label + "1" + "0" * (n_classes - label - 1), 1)
        for label in labels
    ]
    expected += [(label, 2, "1" * n_classes, n_classes) for label in labels]
    assert_rows_equal(
        mask_text_df.select("label", "feature_id", "mask", "n_classes"), expected
    )


def test_subset_dependency_spanning_multiple_aggregates(spark):
    subsets = {f"{a}+{b}": frozenset([a, b]) for a in range(1, 7) for b in range(6, 13)}
    assert len(subsets) > masks.WORDS_PER_AGGREGATE
    model = worked_example.MODEL
    expected = [
        (name, model.positives(s), model.dependency(s)) for name, s in subsets.items()
    ]
    assert_rows_equal(
        dependency.subset_dependency(worked_example.as_wide(spark), subsets), expected
    )


@pytest.mark.parametrize(
    "features", [range(-20, 20), range(-(2**63), 2**63, 2**59)], ids=str
)
def test_cells_deduplicates_and_drops_conflicts_for_any_feature_id(spark, features):
    input_rows = [
        (1, feature, float(index), 0, None) for index, feature in enumerate(features)
    ]
    conflicts = [(1, feature, -1.0, 0, None) for feature in features[::2]]
    data = worked_example.as_long(
        spark, [], extra_rows=input_rows + input_rows + conflicts
    )
    assert_rows_equal(data.cells(), [row[:4] for row in input_rows[1::2]])


def test_pivot_with_many_features_matches_wide_dataset(spark):
    data = worked_example.as_long(spark)
    features = range(-2, 64)
    assert_rows_equal(
        data.wide(features), collect_rows(worked_example.as_wide(spark).wide(features))
    )


def test_working_table_skips_commits_for_noop_changes(spark, tmp_path):
    working_table = WorkingTable(worked_example.as_long(spark), str(tmp_path))
    working_table.append([2, 9])
    working_table.append([4, 2])
    working_table.append([4])
    working_table.drop([9, 77])
    working_table.drop([77])
    assert len(CommitLog(spark, str(tmp_path)).history()) == 3
    assert_rows_equal(
        working_table.describe().filter("object_id = 3"), [(3, 0, "2,4", "101")]
    )
    assert all(str(tmp_path) in file for file in working_table.read().inputFiles())
