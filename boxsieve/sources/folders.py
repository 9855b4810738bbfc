"""The text folder layout: ``class/`` holds ``id,class`` lines, and ``1/``, ``2/``, ... each hold
one feature's ``id,value,class`` lines.

There is no header and no quoting, and fields after the expected ones are ignored. Ids are opaque
text. Files whose names start with ``_`` or ``.`` are leftovers of other tools and are skipped.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxsieve.frames import create_local_df
from boxsieve.functions.values import (
    digest,
    is_finite,
    matches,
    parse_decimal,
    parse_integer,
)
from boxsieve.sources.dataset import Dataset
from boxsieve.storage import (
    CommitLog,
    StoragePath,
    list_partition_values,
    repartition_small_input,
)

CLASS_FOLDER = "class"
FEATURE_FOLDER_PATTERN = "[1-9][0-9]{0,17}"
LINE_FAULTS = ("short", "no_id", "bad_value", "bad_label")
PARSE_COST_FACTOR = 30

_FILE_KIND_SQL = f"""CASE
    WHEN startswith(file_name, '_') OR startswith(file_name, '.') THEN 'skipped'
    WHEN folder = '{CLASS_FOLDER}' THEN 'class'
    WHEN {matches("folder", FEATURE_FOLDER_PATTERN)} THEN 'feature'
    ELSE 'skipped'
END"""

_LINE_FAULT_SQL = f"""CASE
    WHEN kind = 'skipped' THEN NULL
    WHEN n_fields < if(kind = 'class', 2, 3) THEN 'short'
    WHEN object_id = '' THEN 'no_id'
    WHEN kind = 'feature' AND NOT nvl({is_finite("value")}, false) THEN 'bad_value'
    WHEN label IS NULL THEN 'bad_label'
END"""


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add kind, object_id, feature_id, value, label and cause to (folder, file_name, line).

    ``kind`` is 'class', 'feature' or 'skipped'. ``cause`` is the first of ``LINE_FAULTS`` that
    applies to a line, or null.
    """
    split_df = lines_df.selectExpr(
        "*", f"{_FILE_KIND_SQL} AS kind", "split(line, ',', 4) AS fields"
    )
    # Inlining a single-element array stops downstream filters from re-parsing the line per field.
    typed_df = split_df.selectExpr(
        "*",
        f"""inline(array(struct(
            size(fields) AS n_fields,
            fields[0] AS object_id,
            if(kind = 'feature', bigint(folder), NULL) AS feature_id,
            if(kind = 'feature', {parse_decimal("get(fields, 1)")}, NULL) AS value,
            {parse_integer("get(fields, if(kind = 'class', 1, 2))")} AS label)))""",
    )
    return typed_df.selectExpr("*", f"{_LINE_FAULT_SQL} AS cause").drop(
        "fields", "n_fields"
    )


def get_label_rows(parsed_df: DataFrame) -> DataFrame:
    """The good class lines: object_id, label. Repeats and conflicts stay."""
    return parsed_df.filter("kind = 'class' AND cause IS NULL").select(
        "object_id", "label"
    )


def get_feature_rows(parsed_df: DataFrame) -> DataFrame:
    """The good feature lines: object_id, feature_id, value, label. Repeats and conflicts stay."""
    valid_df = parsed_df.filter("kind = 'feature' AND cause IS NULL")
    return valid_df.select("object_id", "feature_id", "value", "label")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their source location and rejection cause."""
    rejected_df = parsed_df.filter("cause IS NOT NULL")
    return rejected_df.drop("kind", "object_id", "feature_id", "value", "label")


def clear_valid_line_text(parsed_df: DataFrame) -> DataFrame:
    """Set ``line`` to null on valid rows before storage, since the typed columns make it redundant."""
    return parsed_df.withColumn("line", F.expr("if(cause IS NULL, NULL, line)"))


def with_file_location(text_df: DataFrame) -> DataFrame:
    """Convert batch or streaming rows from Spark's text source to (folder, file_name, line)."""
    return text_df.selectExpr(
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1) AS folder",
        "_metadata.file_name AS file_name",
        "value AS line",
    )


def list_feature_folders(
    spark: SparkSession, root: str, n_features: int | None = None
) -> list[str]:
    """List the numbered folders under ``root`` in numeric order, up to ``n_features``."""
    names = StoragePath(spark, root).children()
    feature_ids = sorted(
        int(name) for name in names if re.fullmatch(FEATURE_FOLDER_PATTERN, name)
    )
    return [
        str(feature_id)
        for feature_id in feature_ids
        if n_features is None or feature_id <= n_features
    ]


def read_folders(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    n_partitions: int | None = None,
) -> DataFrame:
    """Read only the given folders and parse them with :func:`parse_lines`.

    A missing feature folder is treated as empty, but a missing root or class folder is an error.
    With ``n_partitions``, the scan produces about that many input splits, or more for large files.
    """
    root_path = StoragePath(spark, root)
    existing_folders = set(root_path.children())
    if not root_path.exists():
        raise FileNotFoundError(f"there is no folder {root}")
    if CLASS_FOLDER in folders and CLASS_FOLDER not in existing_folders:
        raise FileNotFoundError(f"there is no folder {CLASS_FOLDER!r} in {root}")
    lines_df = create_local_df(
        spark, [], "folder string, file_name string, line string"
    )
    if paths := [
        f"{root.rstrip('/')}/{folder}"
        for folder in folders
        if folder in existing_folders
    ]:
        lines_df = lines_df.union(
            with_file_location(
                _session_with_split_size(spark, n_partitions).read.text(paths)
            )
        )
    return parse_lines(lines_df)


def _session_with_split_size(
    spark: SparkSession, n_partitions: int | None
) -> SparkSession:
    """Return a session set up for ``n_partitions``, since scans use the reading session's split size."""
    if not n_partitions:
        return spark
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if not key.startswith("spark.") or key.startswith("spark.sql.files."):
            session.conf.set(key, value)
    session.conf.set("spark.sql.files.minPartitionNum", n_partitions)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    return session


def folder_fingerprints(
    spark: SparkSession, root: str, folders: Sequence[str]
) -> dict[str, str]:
    """Hash the names, sizes and modification times of the files in each existing folder."""
    folder_paths = {
        name: StoragePath(spark, f"{root.rstrip('/')}/{name}") for name in folders
    }
    return {
        name: digest(folder_path.path, sorted(folder_path.stamps().items()))
        for name, folder_path in folder_paths.items()
        if folder_path.exists()
    }


def read_class_labels(
    spark: SparkSession,
    root: str,
    quarantine: str | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Read the class folder as (object_id, label).

    Here and in the other readers, the bad lines are committed to the folder ``quarantine``, if one
    is given, as a table of that name.
    """
    parsed_df = read_folders(spark, root, [CLASS_FOLDER], n_partitions)
    return get_label_rows(_quarantine_rejected_lines(parsed_df, quarantine))


def read_feature_column(
    spark: SparkSession,
    root: str,
    feature_id: int,
    quarantine: str | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Read one feature's folder without scanning the others."""
    parsed_df = read_folders(spark, root, [str(feature_id)], n_partitions)
    return get_feature_rows(_quarantine_rejected_lines(parsed_df, quarantine))


def read_feature_dirs(
    spark: SparkSession,
    root: str,
    n_features: int | None = None,
    quarantine: str | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Read the numbered folders, up to ``n_features``, as one long-format DataFrame."""
    parsed_df = read_folders(
        spark, root, list_feature_folders(spark, root, n_features), n_partitions
    )
    return get_feature_rows(_quarantine_rejected_lines(parsed_df, quarantine))


def _quarantine_rejected_lines(
    parsed_df: DataFrame, quarantine: str | None
) -> DataFrame:
    if quarantine is not None:
        CommitLog(parsed_df.sparkSession, quarantine).commit(
            {"quarantine": get_rejected_lines(parsed_df)}
        )
    return parsed_df


def audit_lines(lines_df: DataFrame, quarantine: str) -> DataFrame:
    """Count each file's valid lines and its rejected lines by cause, and quarantine the latter.

    ``lines_df`` must have folder, file_name and line. Any other columns, such as a line number,
    are written along with the rejected lines.
    """
    parsed_df = parse_lines(repartition_small_input(lines_df, PARSE_COST_FACTOR))
    commit_log = CommitLog(lines_df.sparkSession, quarantine)
    commit_log.commit({"quarantine": get_rejected_lines(parsed_df)})
    # Count rejections from the quarantine table to avoid parsing the lines twice.
    rejected_df = commit_log.table("quarantine").select("folder", "file_name", "cause")
    counts_df = (
        lines_df.select("folder", "file_name")
        .unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("folder", "file_name")
        .agg(
            F.expr("count_if(cause IS NULL) AS n_lines"),
            F.expr("count(cause) AS n_bad"),
            *(
                F.expr(f"count_if(cause = '{cause}') AS n_{cause}")
                for cause in LINE_FAULTS
            ),
        )
    )
    return counts_df.selectExpr(
        "folder",
        "file_name",
        f"{_FILE_KIND_SQL} AS kind",
        "n_lines",
        *(f"n_{cause}" for cause in LINE_FAULTS),
        "if(kind = 'skipped', 0, n_lines - n_bad) AS n_good",
    )


def export_feature_folders(dataset: Dataset, output_dir: str) -> str:
    """Write a dataset in the folder layout and return the root of the new folders.

    Labels are encoded as class indices, with the mapping in the ``class_codes`` table in ``output_dir``.
    A later export to the same path replaces this one; :func:`resolve_export_root` finds the latest.
    """
    class_codes_df = dataset.classes.lookup.selectExpr(
        "label", "class_index AS class_code"
    )
    class_lines_df = dataset.objects.join(class_codes_df, "label").selectExpr(
        f"'{CLASS_FOLDER}' AS folder", "concat(object_id, ',', class_code) AS line"
    )
    value_lines_df = (
        dataset.cells()
        .join(class_codes_df, "label")
        .selectExpr(
            "string(feature_id) AS folder",
            "concat(object_id, ',', value, ',', class_code) AS line",
        )
    )
    commit_log = CommitLog(dataset.spark, output_dir)
    version = commit_log.new_version()
    root = commit_log.path(version)
    class_lines_df.unionByName(value_lines_df).write.partitionBy("folder").text(root)
    for folder in list_partition_values(dataset.spark, root, "folder"):
        StoragePath(dataset.spark, f"{root}/folder={folder}").move_to(
            f"{root}/{folder}"
        )
    commit_log.commit({"class_codes": class_codes_df.coalesce(1)}, folders=version)
    return root


def resolve_export_root(spark: SparkSession, output_dir: str) -> str:
    """Return the root of the latest export in ``output_dir``, or ``output_dir`` if there is none."""
    commit_log = CommitLog(spark, output_dir)
    return (
        commit_log.path(commit_log.last()["folders"])
        if "folders" in commit_log.last()
        else output_dir
    )


def export_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Summarize the latest export's files as (folder, class_code, label, n_lines, lo, hi)."""
    root = resolve_export_root(spark, output_dir)
    folders = [
        name for name in StoragePath(spark, root).children() if name[0] not in "_."
    ]
    parsed_df = read_folders(spark, root, folders)
    return (
        parsed_df.filter("cause IS NULL")
        .groupBy("folder", F.expr("label AS class_code"))
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("min(value) AS lo"),
            F.expr("max(value) AS hi"),
        )
        .join(CommitLog(spark, output_dir).table("class_codes"), "class_code")
        .select("folder", "class_code", "label", "n_lines", "lo", "hi")
    )
