"""Validation of input labels and feature rows, reporting the records that cleaning will drop."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from boxsieve.frames import KeyStats, run_concurrently, repartition_by_row_count
from boxsieve.functions.values import finite_or_null, is_finite
from boxsieve.skew import hot_key_join, lookup_join
from boxsieve.sources.long import LongDataset
from boxsieve.storage import CommitLog

log = logging.getLogger(__name__)

CELL_FAULTS = ("unknown", "wrong_label", "bad_value", "conflicting", "repeated")

_CELL_KEY = ["object_id", "feature_id", "label"]
_CELL_FAULT_SQL = """CASE
    WHEN feature_id IS NULL THEN 'no_feature'
    WHEN own_label IS NULL THEN 'unknown'
    WHEN NOT label <=> own_label THEN 'wrong_label'
END"""
_VALUE_FAULT_SQL = f"if({is_finite('value')}, NULL, 'bad_value')"


class DirtyInputError(ValueError):
    """Raised when strict validation finds invalid input."""


def find_label_problems(labels_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Find the ids whose label is missing, conflicting, or inconsistent with their feature rows.

    Returns object_id, problem, n_label_rows and n_cell_rows. Rows without an id are counted
    under a null id, with the problem 'no_id'.
    """
    listed_df = labels_df.selectExpr("object_id", "true AS in_list", "label AS listed")
    cell_labels_df = cells_df.selectExpr(
        "object_id", "false AS in_list", "label AS claimed"
    )
    problem_sql = """CASE
        WHEN object_id IS NULL THEN 'no_id'
        WHEN count_if(in_list) = 0 THEN 'unlisted'
        WHEN min(listed) IS NULL THEN 'unlabelled'
        WHEN min(listed) < max(listed) THEN 'conflict'
        WHEN count_if(NOT in_list) = 0 THEN 'no_cells'
        WHEN min(claimed) <> min(listed) OR max(claimed) <> min(listed) THEN 'cell_mismatch'
    END"""
    return (
        listed_df.unionByName(cell_labels_df, allowMissingColumns=True)
        .groupBy("object_id")
        .agg(
            F.expr(f"{problem_sql} AS problem"),
            F.expr("count_if(in_list) AS n_label_rows"),
            F.expr("count_if(NOT in_list) AS n_cell_rows"),
        )
        .filter("problem IS NOT NULL")
    )


def validate_labels(
    labels_df: DataFrame, cells_df: DataFrame, output_path: str
) -> DataFrame:
    """Commit the ids with label problems to ``output_path`` as the ``findings`` table and return it.

    The commit also records each input's number of rows with a null id as ``rows_without_id``.
    """
    commit_log = CommitLog(labels_df.sparkSession, output_path)
    null_id_metrics = Observation()
    count_exprs = (
        F.expr(f"nvl(sum(if(object_id IS NULL, {column}, 0)), 0) AS {column}")
        for column in ("n_label_rows", "n_cell_rows")
    )
    problems_df = find_label_problems(labels_df, cells_df).observe(
        null_id_metrics, *count_exprs
    )
    findings_df = commit_log.write(
        "findings", problems_df.filter("object_id IS NOT NULL")
    )
    log.info("rows without an id: %s", null_id_metrics.get)
    commit_log.commit(rows_without_id=null_id_metrics.get)
    return findings_df


def with_row_faults(
    cells_df: DataFrame, objects_df: DataFrame, key_stats: KeyStats | None = None
) -> DataFrame:
    """Add ``cause``: the reason a feature row is invalid regardless of other rows, or null.

    An existing cause, such as a parse error, takes precedence.

    This runs for every input batch, so the objects are shuffled: a broadcast would send them all
    through the driver each time. Passing the rows' per-object ``key_stats`` saves one scan.
    """
    existing_cause = "cause" if "cause" in cells_df.columns else "NULL"
    labels_df = _select_object_labels(objects_df).hint("merge")
    return (
        hot_key_join(
            cells_df, labels_df, ["object_id"], "left", narrow=True, census=key_stats
        )
        .withColumn(
            "cause",
            F.expr(
                f"coalesce({existing_cause}, {_CELL_FAULT_SQL}, {_VALUE_FAULT_SQL})"
            ),
        )
        .drop("own_label")
    )


def _select_object_labels(objects_df: DataFrame) -> DataFrame:
    return objects_df.selectExpr("object_id", "label AS own_label")


def find_invalid_cell_groups(data: LongDataset) -> DataFrame:
    """Return the (object, feature, label) groups that do not consist of exactly one valid row.

    Returns those three columns, n_rows, n_finite, disagree, and the group-level fault, if any.

    One shuffle by object serves both the aggregation and the join with the labels. Rows with a hot
    key or a null id would skew a partition, so they are aggregated before they are shuffled.
    """
    is_skewed = F.col("object_id").isNull() | F.col("object_id").isin(
        data.census.hot_keys
    )
    regular_df = repartition_by_row_count(
        data.rows.filter(~is_skewed), data.census.n_rows, "object_id"
    )
    skewed_df = data.rows.filter(is_skewed)
    return _find_invalid_cell_groups(regular_df, data.objects).union(
        _find_invalid_cell_groups(skewed_df, data.objects)
    )


def _find_invalid_cell_groups(cells_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    groups_df = cells_df.groupBy(_CELL_KEY).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"count({finite_or_null('value')}) AS n_finite"),
        F.expr(
            f"nvl(min({finite_or_null('value')}) < max({finite_or_null('value')}), false) AS disagree"
        ),
    )
    return (
        groups_df.join(
            _select_object_labels(objects_df).hint("merge"), "object_id", "left"
        )
        .withColumn("fault", F.expr(_CELL_FAULT_SQL))
        .filter("fault IS NOT NULL OR n_rows > 1 OR n_finite = 0")
        .drop("own_label")
    )


def rejected_rows(cells_df: DataFrame, invalid_groups_df: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`find_invalid_cell_groups`, with their ``cause``.

    Duplicates of an accepted value are harmless and are not included.
    """
    invalid_groups_df = invalid_groups_df.filter(
        "fault IS NOT NULL OR disagree OR n_finite < n_rows"
    )
    # A struct join key is null-safe: structs compare equal even when their fields are null.
    join_key = F.struct(*_CELL_KEY).alias("claim")
    faults_df = invalid_groups_df.select(join_key, "fault", "disagree")
    cause_sql = f"coalesce(fault, {_VALUE_FAULT_SQL}, if(disagree, 'conflicting', NULL)) AS cause"
    joined_df = lookup_join(
        cells_df.select("*", join_key), faults_df, ["claim"], narrow=True
    )
    return joined_df.select(*cells_df.columns, F.expr(cause_sql)).filter(
        "cause IS NOT NULL"
    )


def validate_feature_cells(
    data: LongDataset, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Summarise row validity per feature and commit the rejected rows as the ``quarantine`` table.

    Returns feature_id, n_rows, a count for each of ``CELL_FAULTS``, n_values (the remaining rows),
    and n_missing (the objects without a value). With ``strict``, raises :class:`DirtyInputError`
    unless there is exactly one valid row per object and feature. The quarantine is written first.
    """
    commit_log = CommitLog(data.spark, quarantine_path)
    invalid_groups_df, n_objects = run_concurrently(
        data.spark,
        lambda: commit_log.write("faulty_claims", find_invalid_cell_groups(data)),
        data.objects.count,
    )
    commit_log.commit({"quarantine": rejected_rows(data.rows, invalid_groups_df)})

    fault_counts_df = invalid_groups_df.selectExpr(
        "feature_id",
        "if(fault = 'unknown', n_rows, 0) AS n_unknown",
        "if(fault = 'wrong_label', n_rows, 0) AS n_wrong_label",
        "if(fault IS NULL, n_rows - n_finite, 0) AS n_bad_value",
        "if(fault IS NULL AND disagree, n_finite, 0) AS n_conflicting",
        "if(fault IS NULL AND NOT disagree, greatest(n_finite - 1, 0), 0) AS n_repeated",
    )
    count_columns = [f"n_{fault}" for fault in CELL_FAULTS]
    summary_df = (
        data.rows.groupBy("feature_id")
        .agg(F.expr("count(*) AS n_rows"))
        .unionByName(fault_counts_df, allowMissingColumns=True)
        .groupBy("feature_id")
        .agg(
            *(
                F.expr(f"nvl(sum({name}), 0) AS {name}")
                for name in ["n_rows", *count_columns]
            )
        )
        .selectExpr(
            "*",
            f"n_rows - ({' + '.join(count_columns)}) AS n_values",
            f"{n_objects}L - n_values AS n_missing",
        )
    )
    if strict:
        _raise_on_faults(summary_df, quarantine_path)
    return summary_df.filter("feature_id IS NOT NULL")


def _raise_on_faults(summary_df: DataFrame, quarantine_path: str) -> None:
    invalid_df = summary_df.filter(
        "feature_id IS NULL OR n_values < n_rows OR n_missing > 0"
    )
    first_invalid = invalid_df.orderBy("feature_id").first()
    if first_invalid is None:
        return
    if first_invalid.feature_id is None:
        message = f"{first_invalid.n_rows} rows name no feature"
    else:
        counts = {
            fault: first_invalid[f"n_{fault}"] for fault in (*CELL_FAULTS, "missing")
        }
        details = ", ".join(
            f"{count} {fault}" for fault, count in counts.items() if count
        )
        message = f"feature {first_invalid.feature_id} has faulty rows: {details}"
    raise DirtyInputError(f"{message}; all rejected rows are in {quarantine_path}")
