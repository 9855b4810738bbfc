"""Streaming jobs match the batch results despite out-of-order data, restarts and replays."""

from __future__ import annotations

import os
import random
import time
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from boxsieve.frames import create_local_df
from boxsieve.plans import store
from boxsieve.plans.classify import train_classifier
from boxsieve.plans.store import FeatureStore
from boxsieve.sources.assay import PROBE_SCHEMA, read_samples
from boxsieve.sources.folders import read_class_labels
from boxsieve.sources.long import CELL_SCHEMA, get_labelled_objects
from boxsieve.sources.wide import from_columns
from boxsieve.storage import CommitLog
from boxsieve.streaming import cells, files, folders, probes, scoring
from tests import worked_example
from tests.expected import assert_rows_equal
from tests.model import ReferenceModel
from tests.worked_example import COLUMNS, MODEL, EXPECTED_TRACE, make_cell_rows


class StreamHarness:
    """Writes batches to an input directory and runs a streaming job until they are processed.

    Files in every batch after the first are backdated by a month to simulate a backfill.
    """

    def __init__(self, spark, folder: Path, schema: str):
        self.spark, self.schema = spark, schema
        self.inbox = str(folder / "inbox")
        self.output = str(folder / "output")
        self.start, self._seen = None, set()

    def land(self, rows) -> CommitLog:
        create_local_df(self.spark, rows, self.schema).coalesce(2).write.parquet(
            self.inbox, "append"
        )
        return self.drain()

    def drain(self) -> CommitLog:
        new_files = set(Path(self.inbox).rglob("*")) - self._seen
        for file in new_files if self._seen else []:
            os.utime(file, (time.time(), time.time() - 30 * 24 * 3600))
        self._seen |= new_files
        self.start().awaitTermination()
        return CommitLog(self.spark, self.output)

    def replay(self) -> CommitLog:
        """Delete the last checkpoint commit and rerun, simulating a crash just before it."""
        commits_dir = Path(self.output, "progress", "commits")
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)
        return self.drain()


def make_cell_harness(spark, tmp_path, job) -> StreamHarness:
    harness = StreamHarness(spark, tmp_path, CELL_SCHEMA)
    objects = worked_example.objects(spark)
    read_stream = partial(cells.read_cell_stream, spark, harness.inbox)
    harness.start = lambda: job(read_stream(), objects, harness.output, drain=True)
    return harness


def make_probe_harness(spark, tmp_path, job) -> StreamHarness:
    harness = StreamHarness(spark, tmp_path, PROBE_SCHEMA)
    samples = read_samples(worked_example.objects(spark).toDF("sample_no", "diagnosis"))
    read_stream = partial(probes.read_probe_stream, spark, harness.inbox)
    harness.start = lambda: job(read_stream(), samples, harness.output, drain=True)
    return harness


def make_probe_rows(features) -> list[tuple]:
    """Build probe rows that arrive in the order 3, 4, 1, 2, 5, 6, ..., two per timestamp."""
    hours = {f: (f + 1) // 2 if f > 4 else 2 - (f + 1) // 2 for f in COLUMNS}
    return [(f, None, datetime(2024, 1, 1, hours[f]), COLUMNS[f]) for f in features]


def test_selection_handles_split_duplicate_and_out_of_order_rows(spark, tmp_path):
    harness = make_cell_harness(spark, tmp_path, cells.start_selection)
    remaining_rows = make_cell_rows(range(8, 13))
    random.Random(0).shuffle(remaining_rows)
    harness.land(make_cell_rows(range(1, 8)) + remaining_rows[:30])
    assert_rows_equal(harness.land(remaining_rows[20:]).table("trace"), EXPECTED_TRACE)
    assert len(harness.replay().history()) == 2
    partition_dirs = set(tmp_path.glob("output/*/feature=*"))
    assert "trace" not in harness.land(make_cell_rows()).last()["tables"]
    assert set(tmp_path.glob("output/*/feature=*")) == partition_dirs

    conflicting_row = (3, 2, 100.0, 0, datetime(2020, 1, 1))
    input_rows = [row[:4] for row in [*make_cell_rows(), conflicting_row]]
    model = ReferenceModel.from_long(worked_example.OBJECTS, input_rows)
    commit_log = harness.land([conflicting_row])
    assert_rows_equal(commit_log.table("trace"), model.select()[2])
    assert_rows_equal(commit_log.table("selected"), model.selected_rows())


@pytest.fixture
def pivoted(monkeypatch) -> set[int]:
    """Record the IDs of the features pivoted from the feature store."""
    feature_ids = set()
    original_pivot_onto = store.pivot_onto

    def spy(objects, rows, features, agreed):
        feature_ids.update(features)
        return original_pivot_onto(objects, rows, features, agreed)

    monkeypatch.setattr(store, "pivot_onto", spy)
    return feature_ids


def test_late_row_loads_only_affected_features(spark, tmp_path, pivoted):
    harness = make_cell_harness(spark, tmp_path, cells.start_selection)
    input_rows = []
    rows_by_key = {row[:2]: row for row in make_cell_rows([1, 8, 9, 10])}

    def ingest_and_check(*batch):
        pivoted.clear()
        input_rows.extend(row[:4] for row in batch)
        expected = ReferenceModel.from_long(
            worked_example.OBJECTS, input_rows
        ).select()[2]
        assert_rows_equal(harness.land(batch).table("trace"), expected)
        return expected

    in_range, flips_decision, candidate_row, out_of_range = map(
        rows_by_key.pop, [(6, 8), (9, 10), (4, 10), (7, 1)]
    )
    initial_trace = ingest_and_check(*rows_by_key.values())
    assert ingest_and_check(in_range) != initial_trace and pivoted == set()
    assert ingest_and_check(flips_decision)[-1][3] == "duel_saturated" != initial_trace[
        -1
    ][3] and pivoted == {8, 9, 10}
    assert ingest_and_check(candidate_row) and pivoted == {10}
    assert ingest_and_check(out_of_range) and pivoted == {1}
    conflicting_row = (6, 8, 5.0, 1, None)
    assert ingest_and_check(conflicting_row) and pivoted == set()


def test_late_row_batched_with_many_new_features_skips_revision_lookup(
    spark, tmp_path, monkeypatch
):
    harness = make_cell_harness(spark, tmp_path, cells.start_selection)
    early_rows = make_cell_rows([1, 2, 3])
    late_row = early_rows.pop(1)
    harness.land(early_rows)
    monkeypatch.delattr(FeatureStore, "revisions")
    assert_rows_equal(
        harness.land([late_row, *make_cell_rows(range(4, 13))]).table("trace"),
        EXPECTED_TRACE,
    )


def test_selection_stays_exact_with_random_late_rows(spark, given, tmp_path):
    """Classes are merged into three so that most late values leave the class ranges unchanged."""
    relabel_sql = (
        "SELECT * REPLACE (least(abs(label) // 12, 2) AS label) FROM {} ORDER BY ALL"
    )
    rows = given.sql(relabel_sql.format("feature_cells WHERE feature_id <= 24"))
    labels = given.sql(relabel_sql.format("object_labels"))
    random.Random(1).shuffle(rows)
    (object_id, label), harness = labels[0], StreamHarness(spark, tmp_path, CELL_SCHEMA)
    objects = get_labelled_objects(
        create_local_df(spark, labels, "object_id long, label int")
    )
    read_stream = partial(cells.read_cell_stream, spark, harness.inbox)
    harness.start = lambda: cells.start_selection(
        read_stream(), objects, harness.output, drain=True
    )
    conflicting_rows = [(*row[:2], -1.25, *row[3:]) for row in rows[-8:]]
    single_cell_rows = [(object_id, 30, value, label, None) for value in (1.0, 2.0)]
    input_rows = []
    for batch in (
        [*rows[40:], single_cell_rows[0]],
        rows[:20],
        [*conflicting_rows, single_cell_rows[1]],
        rows[20:40],
    ):
        input_rows += (row[:4] for row in batch)
        assert_rows_equal(
            harness.land(batch).table("trace"),
            ReferenceModel.from_long(labels, input_rows).select()[2],
        )


def test_statistics_exclude_retracted_values(spark, tmp_path):
    harness = make_cell_harness(spark, tmp_path, cells.start_class_statistics)
    now = datetime(2024, 1, 1)
    harness.land(
        [
            (1, 1, 1.0, 0, now),
            (2, 1, 9.0, 0, now),
            (5, 1, 4.0, 1, now),
            (1, 2, 7.0, 0, now),
        ]
    )
    harness.land(
        [
            (1, 1, 1.0, 0, now),
            (2, 1, 8.0, 0, now),
            (5, 1, 5.0, 1, now),
            (3, 1, 2.0, 0, now),
        ]
    )
    expected = [(1, 0, 2, 1.0, 2.0, 1.5), (2, 0, 1, 7.0, 7.0, 7.0)]
    assert_rows_equal(harness.replay().table("statistics"), expected)


def test_readiness_reports_blocking_feature(spark, tmp_path):
    harness = make_cell_harness(spark, tmp_path, cells.start_readiness)
    noon = datetime(2024, 5, 1, 12)
    status = harness.land(make_cell_rows([1, 3]) + make_cell_rows([2])[4:]).table(
        "status"
    )
    assert_rows_equal(
        status, [(1, 12, 5, noon, None), (2, 8, 1, None, 2), (3, 12, 5, noon, 2)]
    )
    harness.land(make_cell_rows([2]))
    assert_rows_equal(
        harness.replay().table("status"), [(f, 12, 5, noon, None) for f in (1, 2, 3)]
    )


def test_each_probe_is_scored_once(spark, tmp_path):
    harness = make_probe_harness(spark, tmp_path, probes.start_probe_scores)
    harness.land(make_probe_rows([5, 5, 9]) + [(20, None, datetime(2024, 1, 1), None)])
    harness.land(make_probe_rows(COLUMNS))
    harness.replay()
    expected = [(f, MODEL.dependency([f]), MODEL.information([f])) for f in COLUMNS]
    assert_rows_equal(probes.read_probe_scores(spark, harness.output), expected)


def test_each_probe_is_evaluated_once_in_arrival_order(spark, tmp_path):
    harness = make_probe_harness(spark, tmp_path, probes.start_probe_selection)
    harness.land(make_probe_rows([6, 5, 4, 3, 2, 1, 4]))
    harness.replay()
    harness.land(make_probe_rows(COLUMNS))
    members, _, trace = MODEL.select([3, 4, 1, 2, *range(5, 13)])
    expected = [
        (probe, action, kept, dependency, size, probe in members)
        for probe, _, _, action, kept, _, dependency, size in trace
        if action != "irrelevant"
    ]
    assert_rows_equal(probes.read_probe_decisions(spark, harness.output), expected)


def test_text_files_are_ingested_once_as_folders_appear(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "")
    harness.start = lambda: folders.start_folder_ingest(
        spark, harness.inbox, harness.output, drain=True
    )
    input_dir = Path(harness.inbox)
    worked_example.write_folders(input_dir, [12, 3])
    harness.drain()
    worked_example.write_folders(input_dir, [1])
    # Synthetic test data: one duplicate line and one malformed line.
    (input_dir / "3" / "late").write_text("1,6.0,0\n1,?,0\n")
    harness.drain()
    harness.replay()
    input_rows = [
        (str(object_id), *rest) for object_id, *rest, _ in make_cell_rows([1, 3, 12])
    ]
    assert_rows_equal(
        folders.read_ingested_rows(spark, harness.output),
        [*input_rows, ("1", 3, 6.0, 0)],
    )
    quarantine_df = folders.read_quarantined_lines(spark, harness.output)
    assert_rows_equal(quarantine_df, [("3", "late", "1,?,0", "bad_value")])


def test_selection_handles_out_of_order_text_files(spark, tmp_path, pivoted):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    for features in range(6, 13), range(1, 6):
        worked_example.write_folders(input_dir, features)
        # Synthetic test data: one malformed line.
        (input_dir / "6" / "damaged").write_text("1,?,0\n")
        objects = get_labelled_objects(read_class_labels(spark, str(input_dir)))
        stream_df = folders.read_folder_stream(spark, str(input_dir))
        cells.start_selection(
            stream_df, objects, output_dir, drain=True
        ).awaitTermination()
    assert_rows_equal(CommitLog(spark, output_dir).table("trace"), EXPECTED_TRACE)
    quarantine_df = FeatureStore(spark, output_dir).quarantine()
    expected = [("damaged", "1,?,0", "bad_value")]
    assert_rows_equal(quarantine_df.select("file_name", "line", "cause"), expected)

    pivoted.clear()
    (input_dir / "3" / "late").write_text("3,5.0,0\n")
    cells.start_selection(stream_df, objects, output_dir, drain=True).awaitTermination()
    input_rows = [*(row[:4] for row in make_cell_rows()), (3, 3, 5.0, 0)]
    expected_trace = ReferenceModel.from_long(
        worked_example.OBJECTS, input_rows
    ).select()[2]
    assert "trace" in CommitLog(spark, output_dir).last()["tables"] and pivoted == set()
    assert_rows_equal(CommitLog(spark, output_dir).table("trace"), expected_trace)


def test_new_objects_are_assigned_nearest_matching_class(spark, tmp_path):
    model_path = str(tmp_path / "model")
    training_data = worked_example.as_wide(
        spark, list("bbaa"), {1: [0, 10, 11, 13]}, "string"
    )
    train_classifier(training_data, model_path, standardise=False)
    harness = StreamHarness(spark, tmp_path, "key bigint, label string, x double")

    def start_query():
        stream_df = files.read_parquet_stream(spark, harness.inbox, harness.schema)
        new_objects = from_columns(stream_df, "key", "label", ["x"])
        return scoring.start_class_assignment(
            new_objects, model_path, harness.output, drain=True
        )

    harness.start = start_query
    harness.land([(1, None, 9.5), (2, "a", 1.0)])
    harness.land([(3, None, 10.5), (4, None, None)])
    harness.replay()
    assigned_df = scoring.read_assigned_classes(spark, harness.output)
    assert_rows_equal(assigned_df, [(1, 1, "b"), (3, 0, "a"), (4, 2, "a")])
