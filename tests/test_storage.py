"""Persisted state: the commit log, the feature store and incremental selection."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from boxsieve.frames import create_local_df
from boxsieve.plans.incremental import update_selection
from boxsieve.plans.store import MAX_PARTS, FeatureLog, FeatureStore, load_by_day
from boxsieve.sources.long import CELL_SCHEMA
from boxsieve.storage import (
    CommitLog,
    ScratchDir,
    create_paged_frame,
    new_shared_folder,
)
from tests import worked_example
from tests.expected import assert_rows_equal, collect_rows


def stop(*arguments, **named):
    raise InterruptedError


def test_table_is_visible_only_after_commit(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        commit_log.table("numbers")
    commit_log.commit({"numbers": spark.range(2)}, key="first/day", note="fine")
    with pytest.raises(PySparkException):
        commit_log.commit(
            {"numbers": spark.range(9).selectExpr("1 div (id - 8) AS id")}, key="second"
        )

    reopened = CommitLog(spark, str(tmp_path))
    assert reopened.has("first/day") and not reopened.has("second")
    assert (reopened.table("numbers").count(), reopened.last()["note"]) == (2, "fine")
    reopened.commit({"numbers": spark.range(5)})
    assert (
        reopened.table("numbers").count(),
        reopened.appended("numbers").count(),
    ) == (5, 7)


def test_rejects_concurrent_writer(spark, tmp_path):
    first = CommitLog(spark, str(tmp_path))
    second = CommitLog(spark, str(tmp_path))
    first.commit(key="mine")
    with pytest.raises(FileExistsError):
        second.commit(key="yours")


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_shared_folder(spark, "purpose").startswith(checkpoint_dir)
    with ScratchDir(spark) as scratch:
        assert checkpoint_dir in scratch.write(spark.range(3)).inputFiles()[0]
    assert not scratch.exists()


def test_create_paged_frame_spills_multiple_pages_to_files(spark, monkeypatch):
    monkeypatch.setattr("boxsieve.storage.PAGE_ROWS", 4)
    df = create_paged_frame(spark, zip(range(10)), "n long")
    assert_rows_equal(df, zip(range(10)))
    assert df.inputFiles()


def test_merge_inserts_deduplicates_and_retracts_conflicts(
    spark, tmp_path, monkeypatch
):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 2)

    def merge_batch(name, rows):
        store = FeatureStore(spark, str(tmp_path))
        store.merge(
            name,
            create_local_df(spark, rows, CELL_SCHEMA),
            worked_example.objects(spark),
        )
        return store

    first_batch = [(1, 1, 5.0, 0, late), (2, 1, 6.0, 0, late), (1, 2, 7.0, 0, late)]
    unchanged_files = (
        merge_batch("first", [*first_batch, (1, 1, 9.0, 2, late)])
        .values([2])
        .inputFiles()
    )
    second_batch = [(1, 1, 5.0, 0, early), (2, 1, 6.5, 0, late), (99, 1, 1.0, 0, late)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "commit", stop)
        merge_batch("second", second_batch)
    assert_rows_equal(FeatureStore(spark, str(tmp_path)).values(), first_batch)

    merge_batch("second", second_batch)
    merge_batch("second", second_batch)
    store = merge_batch("third", [(2, 1, 6.0, 0, late)])
    assert_rows_equal(store.values(), [(1, 1, 5.0, 0, early), (1, 2, 7.0, 0, late)])
    assert store.values([2]).inputFiles() == unchanged_files
    causes = sorted(
        cause for (cause,) in collect_rows(store.quarantine().select("cause"))
    )
    assert causes == ["conflicting", "conflicting", "unknown", "wrong_label"]


def test_merge_writes_only_changed_rows(spark, tmp_path):
    objects = spark.range(1000).selectExpr("id AS object_id", "0 AS label")
    arrival_expr = "TIMESTAMP_NTZ '2024-01-01' AS arrived_at"
    rows = objects.selectExpr("*", "1L AS feature_id", "1D AS value", arrival_expr)
    store = FeatureStore(spark, str(tmp_path))

    def merge_and_count(condition):
        store.merge(condition, rows.filter(condition), objects)
        files = tmp_path.glob("*/feature=1/*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    assert (
        merge_and_count("object_id >= 20") == merge_and_count("object_id >= 500") == 980
    )
    assert merge_and_count("object_id = 0") == 981
    assert [merge_and_count(f"object_id <= {n}") for n in range(1, 20)][
        -1
    ] < 1000 + 2 * 20
    assert store.values().count() == 1000
    assert (
        len({file.rpartition("/")[0] for file in store.values().inputFiles()})
        <= MAX_PARTS
    )


@pytest.mark.parametrize(("max_broadcast", "least", "most"), [(6, 3, 3), (2, 4, 60)])
def test_late_rows_in_large_batch_shuffle_few_stored_rows(
    spark, tmp_path, monkeypatch, max_broadcast, least, most
):
    objects = spark.range(2000).selectExpr("id AS object_id", "0 AS label")
    arrival_expr = "TIMESTAMP_NTZ '2024-01-01' AS arrived_at"
    rows = objects.selectExpr(
        "*", "explode(sequence(1L, 3L)) feature_id", "1D value", arrival_expr
    )
    store = FeatureStore(spark, str(tmp_path))
    matched_dfs = []
    original_stored_near = FeatureLog._stored_near
    store.merge("early", rows.filter("feature_id < 3"), objects)

    def spy(log, incoming_df):
        matched_dfs.append(original_stored_near(log, incoming_df))
        return matched_dfs[-1]

    monkeypatch.setattr(FeatureLog, "_stored_near", spy)
    monkeypatch.setattr("boxsieve.frames.MAX_BROADCAST_VALUES", max_broadcast)
    next_batch = rows.filter("feature_id = 3 OR object_id < feature_id").replace(
        1.0, 2.0, "value"
    )
    assert store.prepare(next_batch, objects) == {1: 1, 2: 2, 3: 2000}
    assert least <= matched_dfs[0].count() <= most
    assert store.values().count() == 6000 - 3


def test_merge_writes_one_file_per_small_feature(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    objects = session.range(500).selectExpr("id AS object_id", "0 AS label")
    arrival_expr = "TIMESTAMP_NTZ '2024-01-01' AS arrived_at"
    rows = objects.selectExpr(
        "*", "explode(sequence(1L, 6L)) feature_id", "1D value", arrival_expr
    )
    store = FeatureStore(session, str(tmp_path))
    store.merge("all", rows, objects)
    assert (store.values().count(), len(store.values().inputFiles())) == (3000, 6)


def test_new_rows_for_already_loaded_day_are_merged(spark, tmp_path):
    def load(rows):
        df = create_local_df(spark, rows, CELL_SCHEMA)
        return load_by_day(df, worked_example.objects(spark), str(tmp_path))

    rows = worked_example.make_cell_rows([1])
    unmatched_row = (99, 1, 1.0, 0, datetime(2024, 5, 1))
    load([*rows[:5], unmatched_row])
    store = load([*rows, unmatched_row])
    assert_rows_equal(store.values(), rows)
    assert store.quarantine().count() == 1


def test_incremental_runs_resume_from_saved_state_only(spark, tmp_path, monkeypatch):
    def run_update(name, features):
        return update_selection(
            str(tmp_path), name, worked_example.as_long(spark, features)
        )

    assert run_update("monday", range(1, 6)).members == {2, 4}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "commit", stop)
        run_update("tuesday", range(6, 13))
    assert run_update("monday", range(1, 13)).members == {2, 4}
    assert run_update("tuesday", range(5, 13)).members == {8, 11}

    commit_log = CommitLog(spark, str(tmp_path))
    assert_rows_equal(commit_log.appended("trace"), worked_example.EXPECTED_TRACE)
    assert commit_log.table("working").columns == ["object_id", "label", "f8", "f11"]
