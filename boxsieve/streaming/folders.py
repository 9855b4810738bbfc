"""Streaming ingestion of feature text files from numbered directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxsieve.sources.folders import (
    with_file_location,
    parse_lines,
    clear_valid_line_text,
)
from boxsieve.streaming.files import file_stream_reader
from boxsieve.streaming.sinks import start_append_sink, read_appended_rows

_STORED_SCHEMA = (
    "object_id string, feature_id bigint, value double, label int,"
    " folder string, file_name string, cause string, line string, status string"
)


def read_folder_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the lines under ``root`` as long-format feature rows for the jobs in ``cells``.

    Invalid lines get a null ``object_id`` and keep their file name, raw text and ``cause``, so the
    job's feature store quarantines them.
    """
    object_id = F.expr("if(cause IS NULL, object_id, NULL)")
    lines = _stream_feature_lines(spark, root)
    return lines.withColumns({"object_id": object_id, "arrived_at": F.localtimestamp()})


def _stream_feature_lines(spark: SparkSession, root: str) -> DataFrame:
    parsed_df = parse_lines(
        with_file_location(file_stream_reader(spark).text(f"{root.rstrip('/')}/[1-9]*"))
    )
    return clear_valid_line_text(parsed_df.filter("kind = 'feature'").drop("kind"))


def start_folder_ingest(
    spark: SparkSession, root: str, folder: str, drain: bool = False
) -> StreamingQuery:
    """Ingest each line under ``root`` exactly once.

    Files must be written atomically; new directories may appear at any time. Valid and quarantined
    lines are two partitions of one table, so each batch commits both atomically.
    """
    lines = _stream_feature_lines(spark, root)
    output_df = lines.selectExpr(
        "*", "if(cause IS NULL, 'good', 'quarantine') AS status"
    )
    return start_append_sink(output_df, folder, drain, ["status"])


def read_ingested_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the good lines: object_id, feature_id, value, label."""
    valid_df = read_appended_rows(spark, folder, _STORED_SCHEMA).filter(
        "status = 'good'"
    )
    return valid_df.select("object_id", "feature_id", "value", "label")


def read_quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quarantined lines: folder, file_name, line, cause."""
    quarantined_df = read_appended_rows(spark, folder, _STORED_SCHEMA).filter(
        "status = 'quarantine'"
    )
    return quarantined_df.select("folder", "file_name", "line", "cause")


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the valid lines: feature_id, label, n_lines, n_objects, lo, hi."""
    return (
        read_ingested_rows(spark, folder)
        .groupBy("feature_id", "label")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("count(DISTINCT object_id) AS n_objects"),
            F.expr("min(value) AS lo"),
            F.expr("max(value) AS hi"),
        )
    )
