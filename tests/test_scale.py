"""Query plan properties that only matter at scale: shuffles, broadcasts and skew."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from boxsieve import frames, skew
from boxsieve.operators import (
    dependency,
    distances,
    information,
    masks,
    statistics,
    validation,
)
from boxsieve.operators.correlations import rank_feature_values
from boxsieve.plans.jobs import select_from_matrix
from boxsieve.plans.store import FeatureStore
from boxsieve.queries import measures
from boxsieve.queries import tables as standard
from boxsieve.queries.sql import prepend_sql_parts
from boxsieve.sources.long import LongDataset
from boxsieve.storage import ScratchDir
from tests import worked_example
from tests.expected import assert_rows_equal, collect_rows


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with auto-broadcast disabled."""

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    with frames.session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with frames.session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
            yield explain


@pytest.mark.parametrize(
    "operator", [LongDataset.wide, masks.subset_masks, distances.class_membership]
)
def test_cleaning_joining_and_grouping_share_one_shuffle(
    spark, given, plan_of, operator
):
    plan = plan_of(operator(standard.load_long_dataset(spark, given.folder), [2, 4]))
    lines = plan.splitlines()
    shuffle_indices = [
        n
        for n, line in enumerate(lines)
        if "Exchange hashpartitioning(object_id" in line
    ]
    for index in shuffle_indices:
        scan_line = next(line for line in lines[index:] if "FileScan" in line)
        assert "REPARTITION_BY_COL" in lines[index] or "object_labels" in scan_line
    assert "In(feature_id, [2,4])" in plan
    assert "arrived_at" not in plan


@pytest.mark.parametrize(
    "query",
    [
        measures.hypercuboid_masks,
        measures.class_approximations,
        measures.center_distances,
    ],
)
def test_relational_operators_use_equi_joins_and_no_python_udfs(
    spark, given, plan_of, query
):
    plan = plan_of(query(spark, given.folder))
    for forbidden in "Cartesian", "NestedLoop", "SinglePartition", "Python", "InArrow":
        assert forbidden not in plan


def test_lookups_over_broadcast_limit_use_shuffle_join(spark, plan_of, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", 1)
    relevance = dependency.feature_relevance(worked_example.as_long(spark))
    assert "Broadcast" not in plan_of(relevance)
    assert_rows_equal(
        relevance.drop("n_positive"), [row[:2] for row in worked_example.EXPECTED_TRACE]
    )


def test_pivot_cleans_rows_once_without_listing_features(spark, given, plan_of):
    data = standard.load_long_dataset(spark, given.folder)
    expected_sql = prepend_sql_parts(
        "-- uses: cells\nSELECT object_id, feature_id, value, label FROM cells"
    )
    assert_rows_equal(data.cells(), given.sql(expected_sql))
    plan = plan_of(data.wide(range(1, 49)))
    assert (plan.count("feature_cells.parquet"), plan.count("partial_min(value")) == (
        1,
        1,
    )
    assert "rows_per_feature" not in vars(data)


@pytest.mark.parametrize(
    "value", ["double(id)", "double('NaN')"], ids=["varied", "identical"]
)
@pytest.mark.parametrize("hot_id", ["1L", "bigint(NULL)"])
def test_quarantine_joins_spread_hot_key_across_partitions(
    spark, monkeypatch, hot_id, value
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    objects = session.range(30_000).selectExpr("id AS object_id", "0 AS label")
    rows = session.range(30_000, numPartitions=64).selectExpr(
        f"if(id % 3 = 1, {hot_id}, id) AS object_id",
        "1L AS feature_id",
        f"if(id % 3 = 1, {value}, double(id)) AS value",
        "0 AS label",
    )
    flagged_df = validation.with_row_faults(rows, objects)
    rejected_df = validation.rejected_rows(
        rows, validation.find_invalid_cell_groups(LongDataset(objects, rows))
    )
    for joined_df, n_rows in (flagged_df, 30_000), (rejected_df, 10_000):
        partition_sizes = Counter(
            row[0]
            for row in collect_rows(joined_df.selectExpr("spark_partition_id()", "*"))
        )
        assert (
            partition_sizes.total() == n_rows
            and max(partition_sizes.values()) < n_rows / 4
        )


@pytest.mark.parametrize(
    "how, n_rows", [("inner", 40_000), ("left", 40_000), ("left", 9)]
)
def test_hot_key_join_matches_plain_join_with_mixed_key_types(spark, how, n_rows):
    skewed_df = spark.range(n_rows).selectExpr(
        "nullif(int(if(id % 2 = 0, 7, id % 9)), 3) AS key"
    )
    lookup_df = spark.range(5, 20).selectExpr("id AS key", "id * 2 AS found")
    actual = (
        skew.hot_key_join(skewed_df, lookup_df, ["key"], how)
        .groupBy("key", "found")
        .count()
    )
    assert_rows_equal(
        actual,
        collect_rows(
            skewed_df.join(lookup_df, "key", how).groupBy("key", "found").count()
        ),
    )


def test_pivot_aggregates_stored_values_once(spark, tmp_path, plan_of):
    data = worked_example.as_long(spark)
    store = FeatureStore(spark, str(tmp_path))
    conflicting_df = data.rows.filter("object_id = 1").withColumn(
        "value", F.col("value") + 1
    )
    store.merge("first", data.rows, data.objects)
    store.merge("second", conflicting_df, data.objects)
    wide_df = store.dataset(data.objects).wide([2, 4])
    assert (
        plan_of(wide_df).count("partial_max(")
        == plan_of(data.objects).count("partial_max(") + 1
    )
    single_batch = LongDataset(data.objects, data.rows.union(conflicting_df))
    assert_rows_equal(wide_df, collect_rows(single_batch.wide([2, 4])))


def test_group_totals_match_window_aggregate(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id % 700) AS key")
    totals = skew.with_group_totals(df, ["key"], ["id"], total=F.sum("id"))
    assert_rows_equal(
        totals,
        collect_rows(df.selectExpr("key", "id", "sum(id) OVER (PARTITION BY key)")),
    )


def test_features_load_in_batches_with_ten_thousand_classes(spark):
    feature_exprs = (f"double(id * {int(f == 250)}) AS f{f}" for f in range(1, 257))
    df = spark.range(10_000, numPartitions=4).selectExpr("id AS label", *feature_exprs)
    selection = select_from_matrix(df, "label", df.columns[1:]).selection
    assert (selection.members, selection.dependency) == ({250}, 1.0)


def test_long_format_rows_are_not_recleaned_for_each_load(spark, monkeypatch):
    data, reads = worked_example.as_long(spark), []
    data.features_per_load, original_read = 3, data._by_object
    monkeypatch.setattr(
        data, "_by_object", lambda features: reads.append(1) or original_read(features)
    )
    ranking = information.feature_ranking(data).select("feature_id", "relevance")
    assert_rows_equal(ranking, [row[:2] for row in worked_example.EXPECTED_TRACE])
    assert len(reads) == 2


def test_hot_object_is_partially_aggregated_before_shuffle(spark, plan_of):
    baseline = worked_example.as_long(spark)
    hot_key_df = spark.range(3 * frames.HOT_KEY_ROWS).selectExpr(
        "1L AS object_id",
        "if(id % 2 = 0, 2L, 22L) AS feature_id",
        "if(id % 2 = 0, 6D, double(id)) AS value",
        "0 AS label",
    )
    skewed = LongDataset(
        baseline.objects,
        baseline.rows.unionByName(hot_key_df, allowMissingColumns=True),
    )
    assert skewed.has_hot_object and not baseline.has_hot_object
    actual = statistics.class_statistics(skewed.cells())
    union_parent = plan_of(actual).partition("Union")[0].splitlines()[-2]
    assert "partial_min(value" in union_parent
    assert_rows_equal(
        actual, collect_rows(statistics.class_statistics(baseline.cells()))
    )


@pytest.mark.parametrize("collect", [frames.collect_bounded, frames.arrow_bounded])
def test_collect_over_limit_raises_instead_of_truncating(spark, collect):
    assert len(collect(spark.range(10), "things", limit=10)) == 10
    with pytest.raises(frames.TooLargeError, match="more than 9 things"):
        collect(spark.range(10), "things", limit=9)


def test_session_setting_is_restored_and_never_overrides_existing_value(spark):
    key = "spark.sql.codegen.hugeMethodLimit"
    with frames.session_setting(spark, key, "9000"):
        with frames.session_setting(spark, key, "8000"):
            assert spark.conf.get(key) == "9000"
    assert spark.conf.get(key, None) is None


def test_ranking_one_feature_is_distributed_despite_ties(spark):
    cells = spark.range(3000).selectExpr(
        "id AS object_id",
        "7L AS feature_id",
        "if(id < 2000, (id % 2 - 0.5D) * 0, id) AS value",
    )
    no_coalesce_conf = "spark.sql.adaptive.coalescePartitions.enabled", "false"
    with frames.session_setting(spark, *no_coalesce_conf), ScratchDir(spark) as scratch:
        ranks = rank_feature_values(cells, scratch)
        assert_rows_equal(
            ranks, [(n, 7, 1000.5 if n < 2000 else n + 1.0) for n in range(3000)]
        )
        assert (
            max(spark.read.parquet(file).count() for file in ranks.inputFiles()) < 1000
        )
