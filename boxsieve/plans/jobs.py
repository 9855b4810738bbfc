"""End-to-end feature selection jobs, one per input format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from boxsieve.frames import run_concurrently
from boxsieve.operators.sparse import sparse_feature_relevance
from boxsieve.operators.validation import find_invalid_cell_groups, rejected_rows
from boxsieve.plans.selector import InputVersion, SelectionResult, select_features
from boxsieve.sources import folders
from boxsieve.sources.long import LongDataset, get_labelled_objects
from boxsieve.sources.sparse import read_sparse_lines
from boxsieve.sources.wide import WideDataset, from_arrays, from_columns
from boxsieve.storage import CommitLog, fingerprint


def select_from_folders(
    spark: SparkSession,
    root: str,
    output: str,
    n_features: int | None = None,
    n_partitions: int | None = None,
    *,
    restarts: int = 3,
    seed: int = 42,
) -> SelectionResult:
    """Select features from the text folders under ``root`` (all numbered folders by default).

    ``root`` may also be the output of an export. ``output`` is used as in :func:`select_features`.
    Its ``input`` subfolder stores the parsed lines and the excluded records: ``quarantine`` (invalid
    lines), ``conflicting_labels`` and ``rejected_rows``. Later runs read the parsed lines instead
    of the raw text. If files were added, changed or removed, the input is parsed again and the
    selection resumes from the first affected feature.
    """
    input_log = CommitLog(spark, f"{output}/input")
    root = folders.resolve_export_root(spark, root)
    folder_names = [
        folders.CLASS_FOLDER,
        *folders.list_feature_folders(spark, root, n_features),
    ]
    fingerprints = folders.folder_fingerprints(spark, root, folder_names)
    if input_log.last().get("source") != fingerprints:
        lines_df = folders.read_folders(spark, root, folder_names, n_partitions)
        stored_df = input_log.write("parsed", folders.clear_valid_line_text(lines_df))
        input_log.commit(
            {"quarantine": folders.get_rejected_lines(stored_df)}, source=fingerprints
        )
    parsed_df = input_log.table("parsed")
    labels_df = folders.get_label_rows(parsed_df)
    data = LongDataset(
        get_labelled_objects(labels_df), folders.get_feature_rows(parsed_df)
    )

    def quarantine_conflicts() -> None:
        if "rejected_rows" not in input_log.last()["tables"]:
            invalid_groups_df = input_log.write(
                "faulty_claims", find_invalid_cell_groups(data)
            )
            conflicts_df = labels_df.distinct().join(
                data.objects, "object_id", "left_anti"
            )
            rejected_df = rejected_rows(data.rows, invalid_groups_df)
            input_log.commit(
                {"conflicting_labels": conflicts_df, "rejected_rows": rejected_df},
                source=fingerprints,
            )

    def run_selection() -> SelectionResult:
        feature_fingerprints = {
            int(name): fingerprints[name] for name in folder_names[1:]
        }
        version = InputVersion(fingerprints[folders.CLASS_FOLDER], feature_fingerprints)
        return select_features(
            data, output, restarts=restarts, seed=seed, version=version
        )

    return run_concurrently(spark, run_selection, quarantine_conflicts)[0]


def select_from_matrix(
    df: DataFrame,
    label_column: str,
    feature_columns: Sequence[str],
    output: str | None = None,
    *,
    restarts: int = 3,
    seed: int = 42,
) -> SelectionResult:
    """Select features from numeric columns, processed in the order listed and numbered from 1.

    ``df`` is scanned several times, so materialize it first if it is expensive or nondeterministic.
    """
    data = from_columns(df, None, label_column, feature_columns)
    return select_features(data, output, restarts=restarts, seed=seed)


def select_from_vectors(
    df: DataFrame,
    label_column: str,
    array_column: str,
    output: str | None = None,
    *,
    restarts: int = 3,
    seed: int = 42,
) -> SelectionResult:
    """Select features from an array column, using 1-based array positions as feature ids."""
    data = from_arrays(df, None, label_column, array_column)
    return select_features(data, output, restarts=restarts, seed=seed)


def select_from_sparse(
    lines_df: DataFrame, output: str, *, restarts: int = 3, seed: int = 42
) -> SelectionResult:
    """Select features from sparse text rows (line_id, line), using the indices as feature ids.

    Relevance is computed from the explicit entries alone, so only the few features that can pass
    the relevance threshold are densified. Invalid lines go to ``quarantine`` in ``output/input``.
    """
    data = read_sparse_lines(lines_df, f"{output}/input")
    relevance = sparse_feature_relevance(data)
    version = InputVersion(fingerprint(lines_df))
    return select_features(
        data, output, restarts=restarts, seed=seed, relevance=relevance, version=version
    )


def select_with_report(data: LongDataset, output: str) -> DataFrame:
    """Select features, then commit and return a one-row ``report`` table for monitoring.

    The report is stored alongside the selection. ``n_rows`` is the sum of ``n_values``,
    ``n_repeated`` (duplicate rows for those values) and ``n_left_out``. Of the ``n_decided``
    features, ``n_irrelevant`` failed the relevance threshold and ``n_selected`` remain selected.
    """

    def count_values() -> tuple[int, int]:
        return (
            data.counted_cells().selectExpr("count(*)", "nvl(sum(n_rows), 0)").first()
        )

    result, (n_values, n_used_rows) = run_concurrently(
        data.inspected().spark, lambda: select_features(data, output), count_values
    )
    n_rows = sum(data.rows_per_feature.values())
    selection = result.selection
    report_df = result.trace.selectExpr(
        f"{data.classes.n_objects}L AS n_objects",
        f"{n_rows}L AS n_rows",
        f"{n_values}L AS n_values",
        f"{n_used_rows - n_values}L AS n_repeated",
        f"{n_rows - n_used_rows}L AS n_left_out",
        "count(*) AS n_decided",
        "count_if(action = 'irrelevant') AS n_irrelevant",
        f"{len(selection.members)}L AS n_selected",
        f"{selection.dependency}D AS dependency",
        f"{result.report['elapsed_seconds']}D AS elapsed_seconds",
    )
    commit_log = CommitLog(data.spark, output)
    commit_log.commit({"report": report_df})
    return commit_log.table("report")


def write_reduced_dataset(
    data: WideDataset, output: str, id_column: str = "object_id"
) -> DataFrame:
    """Select features, then write all rows, labelled or not, with only the selected columns.

    Commits the ``reduced`` and ``selected`` tables to ``output``, replacing those of any previous
    run, and returns ``reduced`` as read back from storage.
    """
    result = select_features(data)
    reduced_df = data.all_rows(result.selection.members).withColumnRenamed(
        "object_id", id_column
    )
    commit_log = CommitLog(data.spark, output)
    commit_log.commit({"reduced": reduced_df, "selected": result.selected})
    return commit_log.table("reduced")
