"""Tests for text formats, quarantine tables and input validation. Corrupt lines are synthetic."""

from __future__ import annotations

import json
import math
import shutil

import pytest

from boxsieve import cli
from boxsieve.frames import create_local_df
from boxsieve.operators.validation import (
    DirtyInputError,
    validate_feature_cells,
    validate_labels,
)
from boxsieve.plans.jobs import select_from_folders
from boxsieve.sources import folders
from boxsieve.sources.sparse import read_sparse_lines
from boxsieve.storage import CommitLog
from tests import worked_example
from tests.expected import assert_rows_equal, collect_rows
from tests.model import ReferenceModel
from tests.worked_example import COLUMNS, LABELS, EXPECTED_TRACE


@pytest.fixture
def root(tmp_path):
    root = tmp_path / "text files"
    worked_example.write_folders(root)
    (root / "class" / "more").write_bytes(b"13,1\r\n13,2\r\nid,class\r\n")
    (root / "10" / "more").write_text("1,NaN,0\n\n99,1,0\n")
    (root / "10" / "_unfinished").write_text("1,55,0\n")
    (root / "05").mkdir()
    (root / "05" / "part-0").write_text("1,55,0\n")
    return str(root)


def test_readers_keep_valid_lines_and_quarantine_invalid_lines(spark, root, tmp_path):
    labels_df = folders.read_class_labels(spark, root, str(tmp_path / "labels"))
    example_labels = [
        (str(object_id), label) for object_id, label in worked_example.OBJECTS
    ]
    assert_rows_equal(labels_df, [*example_labels, ("13", 1), ("13", 2)])
    quarantine_df = CommitLog(spark, str(tmp_path / "labels")).table("quarantine")
    assert_rows_equal(quarantine_df, [("class", "more", "id,class", "bad_label")])

    cells_df = folders.read_feature_dirs(spark, root, quarantine=str(tmp_path / "rows"))
    input_rows = [
        (str(object_id), *rest)
        for object_id, *rest, _ in worked_example.make_cell_rows()
    ]
    assert_rows_equal(cells_df, [*input_rows, ("99", 10, 1.0, 0)])
    quarantine_df = CommitLog(spark, str(tmp_path / "rows")).table("quarantine")
    assert_rows_equal(
        quarantine_df,
        [("10", "more", "1,NaN,0", "bad_value"), ("10", "more", "", "short")],
    )


def test_read_feature_column_scans_only_requested_folder(spark, root):
    feature_df = folders.read_feature_column(spark, root, 1)
    assert {file.split("/")[-2] for file in feature_df.inputFiles()} == {"1"}
    assert feature_df.count() == 12
    missing_df = folders.read_feature_column(spark, root, 40)
    assert missing_df.dtypes == feature_df.dtypes and missing_df.count() == 0
    with pytest.raises(FileNotFoundError):
        folders.read_feature_column(spark, f"{root}-mistyped", 1)


def test_folder_job_resumes_in_numeric_folder_order(spark, root, tmp_path):
    output = str(tmp_path / "output")
    assert_rows_equal(
        select_from_folders(spark, root, output, n_features=7).trace, EXPECTED_TRACE[:7]
    )
    assert_rows_equal(select_from_folders(spark, root, output).trace, EXPECTED_TRACE)
    input_log = CommitLog(spark, f"{output}/input")
    assert input_log.table("quarantine").count() == 3
    assert_rows_equal(input_log.table("conflicting_labels"), [("13", 1), ("13", 2)])
    assert_rows_equal(input_log.table("rejected_rows"), [("99", 10, 1.0, 0, "unknown")])
    assert_rows_equal(select_from_folders(spark, root, output).trace, EXPECTED_TRACE)


def test_folder_job_reprocesses_late_and_modified_folders(spark, tmp_path):
    root = tmp_path / "input"
    output = str(tmp_path / "output")
    worked_example.write_folders(root, [1, 2, 5])
    select_from_folders(spark, str(root), output)
    worked_example.write_folders(tmp_path / "late", [3, 4])
    for name in "3", "4":
        shutil.copytree(tmp_path / "late" / name, root / name)
    assert_rows_equal(
        select_from_folders(spark, str(root), output).trace, EXPECTED_TRACE[:5]
    )
    assert 2 in [
        metadata.get("n_earlier") for metadata in CommitLog(spark, output).history()
    ]

    (root / "2" / "more").write_text("5,100.0,1\n")
    input_rows = [
        *(row[:4] for row in worked_example.make_cell_rows(range(1, 6))),
        (5, 2, 100.0, 1),
    ]
    result = select_from_folders(spark, str(root), output)
    assert_rows_equal(
        result.trace,
        ReferenceModel.from_long(worked_example.OBJECTS, input_rows).select()[2],
    )
    assert result.report["n_repeated_or_left_out"] == 2


def test_folder_job_accepts_export_and_rejects_root_without_class_folder(
    spark, tmp_path
):
    export_dir = str(tmp_path / "export")
    output = str(tmp_path / "output")
    with pytest.raises(FileNotFoundError, match="'class'"):
        select_from_folders(spark, str(tmp_path), output)
    folders.export_feature_folders(worked_example.as_wide(spark), export_dir)
    assert_rows_equal(
        select_from_folders(spark, export_dir, output).trace, EXPECTED_TRACE
    )


def test_n_partitions_splits_scan_without_shuffle(spark, root, capsys):
    cells_df = folders.read_feature_dirs(spark, root, n_features=1, n_partitions=6)
    cells_df.explain()
    assert "Exchange" not in capsys.readouterr().out and cells_df.sparkSession is spark
    assert (
        len(set(collect_rows(cells_df.selectExpr("spark_partition_id()")))) >= 6
        and cells_df.count() == 12
    )


def test_export_round_trips_doubles_and_replaces_previous_export(spark, tmp_path):
    edge_cases = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, 2e23, math.nan, 1 / 3]
    folders.export_feature_folders(worked_example.as_wide(spark), str(tmp_path))
    data = worked_example.as_wide(spark, ["b,", "a"] * 3, {1: edge_cases}, "string")
    root = folders.export_feature_folders(data, str(tmp_path))
    assert root == folders.resolve_export_root(spark, str(tmp_path))
    expected = [
        (str(object_id), 1, x, object_id % 2)
        for object_id, x in enumerate(edge_cases, 1)
        if not math.isnan(x)
    ]
    assert sorted(collect_rows(folders.read_feature_dirs(spark, root))) == expected
    assert folders.read_class_labels(spark, root).count() == 6
    assert_rows_equal(
        CommitLog(spark, str(tmp_path)).table("class_codes"), [("a", 0), ("b,", 1)]
    )


def test_sparse_reader_rejects_entire_line_on_error(spark, tmp_path):
    invalid_lines = {
        "1 2:1 x": "malformed",
        "9999999999 2:1": "bad_label",
        "1 2:1 0:1": "bad_index",
        "1 2:1 +2:1": "repeated_index",
        "1 2:1 3:1e400": "bad_value",
    }
    lines = ["+1 7:.5 2:0", "-1", *invalid_lines]
    lines_df = create_local_df(spark, enumerate(lines), "line_id bigint, line string")
    parsed = read_sparse_lines(lines_df, str(tmp_path))
    commit_log = CommitLog(spark, str(tmp_path))
    assert_rows_equal(parsed.entries(), [(0, 7, 0.5, 1), (0, 2, 0.0, 1)])
    assert_rows_equal(commit_log.table("labels"), [(0, 1), (1, -1)])
    assert_rows_equal(
        commit_log.table("quarantine").select("line", "cause"), invalid_lines.items()
    )


INVALID_ROWS = {
    (None, 1, 1.0, 0, None): "unknown",
    (1, None, 1.0, 0, None): "no_feature",
    (1, 2, 6.0, None, None): "wrong_label",
    (2, 2, math.inf, 0, None): "bad_value",
    (3, 2, 0.5, 0, None): "conflicting",
}


def test_rejected_rows_are_quarantined_with_their_cause(spark, tmp_path):
    data = worked_example.as_long(spark, extra_rows=INVALID_ROWS)
    with pytest.raises(DirtyInputError, match="1 rows name no feature"):
        validate_feature_cells(data, str(tmp_path), strict=True)
    expected = [(*row[:4], cause) for row, cause in INVALID_ROWS.items()]
    quarantine_df = (
        CommitLog(spark, str(tmp_path)).table("quarantine").drop("arrived_at")
    )
    assert_rows_equal(quarantine_df, [*expected, (3, 2, 4.0, 0, "conflicting")])


def test_strict_mode_accepts_clean_input_and_rejects_duplicates(spark, tmp_path):
    report_df = validate_feature_cells(
        worked_example.as_long(spark), str(tmp_path), strict=True
    )
    assert_rows_equal(
        report_df, [(feature, 12, 0, 0, 0, 0, 0, 12, 0) for feature in COLUMNS]
    )
    duplicated_data = worked_example.as_long(
        spark, extra_rows=worked_example.make_cell_rows([7])[:2]
    )
    with pytest.raises(DirtyInputError, match="feature 7 has faulty rows: 2 repeated"):
        validate_feature_cells(duplicated_data, str(tmp_path), strict=True)


def test_label_validation_reports_rows_with_null_id(spark, tmp_path):
    data = worked_example.as_long(spark, extra_rows=INVALID_ROWS)
    assert collect_rows(validate_labels(data.objects, data.rows, str(tmp_path))) == []
    null_id_counts = CommitLog(spark, str(tmp_path)).last()["rows_without_id"]
    assert null_id_counts == {"n_label_rows": 0, "n_cell_rows": 1}


def test_command_line(spark, root, tmp_path, capsys):
    def run_cli(command, source, *options):
        cli.main(
            [
                command,
                str(source),
                str(tmp_path / f"{command}-output"),
                *map(str, options),
            ]
        )
        return json.loads(capsys.readouterr().out)

    assert run_cli("folders", root, "--features", 7, "--partitions", 3)["selected"] == [
        2,
        7,
    ]

    column_names = [f"f{feature}" for feature in COLUMNS]
    wide_df = worked_example.as_wide(spark).frame.selectExpr(
        "*", f"array({', '.join(column_names)}) AS all"
    )
    wide_df.write.parquet(str(tmp_path / "wide"))
    matrix_result = run_cli(
        "matrix", tmp_path / "wide", "--label", "label", "--columns", *column_names
    )
    assert (matrix_result["selected"], matrix_result["dependency"]) == ([8, 11], 1.0)
    assert matrix_result["columns"] == ["f8", "f11"]
    vectors_result = run_cli(
        "vectors", tmp_path / "wide", "--label", "label", "--column", "all", "--seed", 1
    )
    assert vectors_result["selected"] == [8, 12]

    pairs = [
        [f"{f}:{COLUMNS[f][row]}" for f in COLUMNS if COLUMNS[f][row]]
        for row in range(12)
    ]
    lines = (
        " ".join([str(label), *row_pairs]) for label, row_pairs in zip(LABELS, pairs)
    )
    (tmp_path / "sparse.txt").write_text("\n".join(lines))
    assert run_cli("sparse", tmp_path / "sparse.txt")["selected"] == [8, 11]

    data = worked_example.as_long(spark, extra_rows=[(99, 1, 1.0, 0, None)])
    data.objects.write.parquet(str(tmp_path / "labels"))
    data.rows.write.parquet(str(tmp_path / "rows"))
    long_args = tmp_path / "rows", "--labels", tmp_path / "labels"
    assert run_cli("long", *long_args)["selected"] == [8, 11]
    expected_counts = {
        "n_label_problems": 1,
        "n_rows": 145,
        "n_values": 144,
        "n_missing": 0,
    }
    assert run_cli("check", *long_args) == expected_counts
    with pytest.raises(SystemExit, match="1 unknown"):
        run_cli("check", *long_args, "--strict")
