"""Run a selection, or check its input, from the command line."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from boxsieve.operators.validation import (
    DirtyInputError,
    validate_feature_cells,
    validate_labels,
)
from boxsieve.plans import jobs
from boxsieve.plans.selector import SelectionResult, select_features
from boxsieve.session import build_session
from boxsieve.sources.long import LongDataset, get_labelled_objects
from boxsieve.storage import CHECKPOINT_SETTING, CommitLog


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print a one-line JSON summary of its result."""
    options = _build_parser().parse_args(argv)
    spark = build_session()
    if not (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        spark.sparkContext.setCheckpointDir(f"{options.output}/scratch")
    if options.command == "check":
        try:
            summary = _run_check(spark, options)
        except DirtyInputError as error:
            raise SystemExit(str(error)) from error
    else:
        result = _run_select(spark, options)
        selected_ids = sorted(result.selection.members)
        dependency = result.selection.dependency
        summary = {"selected": selected_ids, "dependency": dependency, **result.report}
        if options.command == "matrix":
            summary["columns"] = [
                options.columns[feature_id - 1] for feature_id in selected_ids
            ]
    print(json.dumps(summary))


def _run_select(spark: SparkSession, options: argparse.Namespace) -> SelectionResult:
    input_path = options.input
    output_path = options.output
    kwargs = {"restarts": options.restarts, "seed": options.seed}
    if options.command == "folders":
        folder_args = options.features, options.partitions
        return jobs.select_from_folders(
            spark, input_path, output_path, *folder_args, **kwargs
        )
    if options.command == "sparse":
        text_df = spark.read.text(input_path)
        lines_df = text_df.selectExpr(
            "monotonically_increasing_id() AS line_id", "value AS line"
        )
        return jobs.select_from_sparse(lines_df, output_path, **kwargs)
    df = spark.read.parquet(input_path)
    if options.command == "matrix":
        return jobs.select_from_matrix(
            df, options.label, options.columns, output_path, **kwargs
        )
    if options.command == "vectors":
        return jobs.select_from_vectors(
            df, options.label, options.column, output_path, **kwargs
        )
    objects_df = get_labelled_objects(spark.read.parquet(options.labels))
    return select_features(LongDataset(objects_df, df), output_path, **kwargs)


def _run_check(spark: SparkSession, options: argparse.Namespace) -> dict:
    labels_df = spark.read.parquet(options.labels)
    cells_df = spark.read.parquet(options.input)
    label_issues_df = validate_labels(labels_df, cells_df, f"{options.output}/labels")
    dataset = LongDataset(get_labelled_objects(labels_df), cells_df)
    commit_log = CommitLog(spark, options.output)
    commit_log.commit(
        {
            "features": validate_feature_cells(
                dataset, f"{options.output}/cells", options.strict
            )
        }
    )
    sum_exprs = (
        f"nvl(sum({name}), 0) AS {name}" for name in ("n_rows", "n_values", "n_missing")
    )
    summary = commit_log.table("features").selectExpr(*sum_exprs).first().asDict()
    return {"n_label_problems": label_issues_df.count(), **summary}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="boxsieve", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, help_text: str, search_args: bool = True
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=help_text, description=help_text)
        sub.add_argument("input", help="path of the data")
        sub.add_argument(
            "output", help="folder for the results; use it again to resume"
        )
        if search_args:
            sub.add_argument(
                "--restarts", type=int, default=3, help="of the redundancy search"
            )
            sub.add_argument(
                "--seed", type=int, default=42, help="for that search and for ties"
            )
        return sub

    folders = add_command(
        "folders", "select from a class folder and numbered folders of text files"
    )
    folders.add_argument("--features", type=int, help="stop after this folder number")
    folders.add_argument(
        "--partitions", type=int, help="least number of splits of the text files"
    )

    matrix = add_command(
        "matrix", "select among the numeric columns of a Parquet table"
    )
    matrix.add_argument("--label", required=True, help="the class column")
    matrix.add_argument(
        "--columns", required=True, nargs="+", help="features, in arrival order"
    )

    vectors = add_command(
        "vectors", "select among the positions of a Parquet table's array column"
    )
    vectors.add_argument("--label", required=True, help="the class column")
    vectors.add_argument("--column", required=True, help="the array column")

    add_command(
        "sparse", "select among the indices of 'label index:value ...' text rows"
    )

    long = add_command(
        "long", "select from Parquet rows of object_id, feature_id, value, label"
    )
    check = add_command(
        "check", "account for the faulty rows of such a table", search_args=False
    )
    check.add_argument(
        "--strict", action="store_true", help="fail on any faulty feature row"
    )
    for sub in long, check:
        sub.add_argument(
            "--labels", required=True, help="Parquet table of object_id, label"
        )
    return parser
