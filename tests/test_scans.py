"""Large tables are scanned no more than needed, and results stay correct on dirty data."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from boxsieve import frames, skew
from boxsieve.frames import create_local_df
from boxsieve.operators import correlations
from boxsieve.operators.statistics import class_statistics
from boxsieve.plans.store import FeatureStore, load_by_day
from boxsieve.sources.long import CELL_SCHEMA, LongDataset
from boxsieve.storage import ScratchDir, write_table
from tests.expected import assert_rows_equal, collect_rows

N_OBJECTS, N_FEATURES = 1000, 20
N_CELLS = N_OBJECTS * N_FEATURES


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> LongDataset:
    """Return a file-backed dataset with one valid row per object and feature."""
    root = tmp_path_factory.mktemp("long")
    objects = spark.range(0, N_OBJECTS, 1, 2).selectExpr(
        "id object_id", "int(id % 3) label"
    )
    rows = objects.selectExpr(
        "*", f"explode(sequence(1L, {N_FEATURES}L)) feature_id"
    ).selectExpr(
        "object_id",
        "feature_id",
        "double(pmod(hash(object_id, feature_id), 500)) value",
        "label",
        "TIMESTAMP_NTZ '2024-01-01' arrived_at",
    )
    return LongDataset(
        write_table(objects, f"{root}/objects"), write_table(rows, f"{root}/rows")
    )


def n_passes(spark, action: Callable[[], object]) -> int:
    """Run an action and return its input record count as a rounded multiple of ``N_CELLS``."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    stages = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    n_rows = sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )
    return round(n_rows / N_CELLS)


def test_correlations_avoid_extra_scans_for_counting_or_listing(spark, data):
    data.inspected()
    # Passes: one to clean, three to sort and number rows, two to find large tie groups,
    # and one to rank and pair.
    assert (
        1 <= n_passes(spark, lambda: correlations.rank_correlations(data, [1, 2])) <= 7
    )


def test_correlations_handle_invalid_rows_and_disjoint_features(spark):
    objects = create_local_df(
        spark, [(n, 0) for n in range(6)], "object_id long, label int"
    )
    columns = {
        1: {0: 1.0, 1: 2.0, 2: 3.0},
        2: {0: 5.0, 1: 0.0, 2: -0.0, 3: 9.0},
        3: {4: 1.0},
    }
    valid = [
        (n, f, value, 0, None)
        for f, column in columns.items()
        for n, value in column.items()
    ]
    invalid = [
        (None, 1, 7.0),
        (0, None, 7.0),
        (3, 1, None),
        (0, 4, float("nan")),
        (99, 1, 7.0),
    ]
    invalid += [(5, 1, 1.0), (5, 1, 2.0)]
    rows = create_local_df(
        spark, [*valid, *valid, *((*row, 0, None) for row in invalid)], CELL_SCHEMA
    )
    data = LongDataset(objects, rows)
    negative_corr = -(0.75**0.5)
    expected = [(2, 1, False, 3, negative_corr), (3, 1, True, 0, None)]
    expected += [(1, 3, True, 0, None), (2, 3, False, 0, None)]
    assert_rows_equal(correlations.rank_correlations(data, [1, 3]), expected)
    assert_rows_equal(
        correlations.rank_correlations(data, [1]), [expected[0], (3, 1, False, 0, None)]
    )
    assert_rows_equal(correlations.rank_correlations(data, []), [])
    assert_rows_equal(
        correlations.rank_correlations(LongDataset(objects, rows.limit(0)), [1]), []
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_ranks_are_correct_for_features_starting_at_any_block_offset(
    spark, monkeypatch, broadcasts
):
    monkeypatch.setattr(correlations, "STRETCH", 4)
    if not broadcasts:
        monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", -1)
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    columns = {size: [float(n * n % 5) for n in range(size)] for size in range(1, 16)}
    cells = [
        (n, f, value) for f, column in columns.items() for n, value in enumerate(column)
    ]
    expected = [
        (n, f, sorted(columns[f]).index(value) + (columns[f].count(value) + 1) / 2)
        for n, f, value in cells
    ]
    cells = create_local_df(
        spark, cells, "object_id long, feature_id long, value double"
    )
    with ScratchDir(spark) as scratch:
        assert_rows_equal(correlations.rank_feature_values(cells, scratch), expected)


def test_incoming_batch_is_sampled_once(spark, data, tmp_path):
    # One pass each to split by day, sample, merge, quarantine and count the new parts.
    assert (
        1
        <= n_passes(spark, lambda: load_by_day(data.rows, data.objects, str(tmp_path)))
        <= 5
    )


@pytest.mark.parametrize("n_frequent", [0, 1, 2, 5])
def test_key_stats_report_all_hot_keys_regardless_of_frequent_key_limit(
    spark, n_frequent
):
    df = spark.range(620_000).selectExpr("int(id >= 400000) + int(id >= 600000) AS key")
    key_stats = frames.estimate_key_stats(df, "key", n_frequent)
    assert key_stats.n_rows == pytest.approx(620_000, rel=0.2)
    assert (sorted(key_stats.hot_keys), key_stats.frequent_keys) == (
        [0, 1],
        [0, 1, 2][:n_frequent],
    )


@pytest.mark.parametrize(
    "n_copies", [frames.HOT_KEY_ROWS // 5, 2 * frames.HOT_KEY_ROWS]
)
@pytest.mark.parametrize(
    "hot_id, cause", [("1L", "bad_value"), ("bigint(NULL)", "unknown")]
)
def test_merge_spreads_hot_key_without_losing_valid_rows(
    spark, data, tmp_path, monkeypatch, hot_id, cause, n_copies
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", n_copies // 16)
    hot_key_df = spark.range(n_copies, numPartitions=64).selectExpr(
        hot_id, "1L", "double('NaN')", "1", "TIMESTAMP_NTZ '2024-01-01'"
    )
    store = FeatureStore(spark, str(tmp_path))
    store.merge("empty", data.rows.limit(0), data.objects)
    store.merge("flooded", data.rows.union(data.rows).union(hot_key_df), data.objects)
    assert_rows_equal(store.values(), collect_rows(data.rows))
    assert_rows_equal(store.quarantine().groupBy("cause").count(), [(cause, n_copies)])
    files = store.ledger.appended("rejected").inputFiles()
    assert max(pq.read_metadata(file).num_rows for file in files) < n_copies / 3


def test_statistics_shuffle_by_object_only_for_multi_part_features(
    spark, data, tmp_path, capsys
):
    store = FeatureStore(spark, str(tmp_path))
    is_late = "(feature_id = 2 AND object_id < 9)"
    store.merge("early", data.rows.filter(f"NOT {is_late}"), data.objects)
    store.merge("late", data.rows.filter(is_late), data.objects)
    for features, n_shuffles in ([1, 3], 0), ([1, 2], 1):
        statistics = class_statistics(store.values(features))
        statistics.explain()
        assert capsys.readouterr().out.count("hashpartitioning(object_id") == n_shuffles
        assert_rows_equal(
            statistics, collect_rows(class_statistics(data.cells(features)))
        )


def test_single_part_is_deduplicated_and_excludes_invalid_rows(spark, tmp_path):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 2)
    object_rows = [(1, 0), (1, 0), (2, 0), (3, None), (None, 0)]
    objects = create_local_df(spark, object_rows, "object_id long, label int")
    rows = [(1, 1, 5.0, 0, late), (1, 1, 5.0, 0, early), (1, 2, 7.0, 0, None)]
    rows += [(2, 1, 6.0, 0, late), (2, 1, 6.5, 0, late), (2, 2, None, 0, late)]
    rows += [(None, 1, 1.0, 0, late), (3, 1, 1.0, None, late), (1, None, 1.0, 0, late)]
    store = FeatureStore(spark, str(tmp_path))
    store.merge("only", create_local_df(spark, rows, CELL_SCHEMA), objects)
    assert_rows_equal(store.values(), [(1, 1, 5.0, 0, early), (1, 2, 7.0, 0, None)])
    assert_rows_equal(store.values([2, 9]), [(1, 2, 7.0, 0, None)])
    assert_rows_equal(store.values([]), [])
    conflicts = store.quarantine().filter("cause = 'conflicting'")
    assert_rows_equal(conflicts.select("object_id", "value"), [(2, 6.0), (2, 6.5)])
