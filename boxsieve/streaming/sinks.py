"""Exactly-once sinks for the streaming jobs: Parquet append and idempotent ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from boxsieve.frames import create_local_df
from boxsieve.storage import CommitLog, StoragePath


def start_append_sink(
    stream_df: DataFrame,
    output_dir: str,
    available_now: bool,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet table. The file sink's metadata log makes replays idempotent."""
    writer = (
        _build_stream_writer(stream_df, output_dir, available_now)
        .format("parquet")
        .partitionBy(*partition_by)
    )
    return writer.start(f"{output_dir}/table")


def read_appended_rows(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """Read the rows committed so far by :func:`start_append_sink`."""
    path = f"{output_dir}/table"
    if not StoragePath(spark, path).exists():
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def start_batch_commit_sink(
    stream_df: DataFrame,
    output_dir: str,
    available_now: bool,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch that has not been committed yet.

    The callback must write to the commit log in ``output_dir``, using the batch id as the key.
    Spark only ever replays the latest batch, so only the last commit needs to be checked.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if CommitLog(batch_df.sparkSession, output_dir).last().get("key") == str(
            batch_id
        ):
            # Upstream stateful operators only commit their state if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, batch_id)

    return (
        _build_stream_writer(stream_df, output_dir, available_now)
        .foreachBatch(process_if_uncommitted)
        .start()
    )


def _build_stream_writer(
    stream_df: DataFrame, output_dir: str, available_now: bool
) -> DataStreamWriter:
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/progress"
    )
    return writer.trigger(availableNow=True) if available_now else writer
