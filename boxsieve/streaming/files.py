"""File sources for Structured Streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# By default Spark ignores files over a week older than the newest one, and moving a file preserves
# its modification time.
UNLIMITED_FILE_AGE = "1000000d"


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that picks up every new file regardless of its modification time."""
    return spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files under ``path``, recursively."""
    return (
        file_stream_reader(spark).schema(schema).parquet(path, recursiveFileLookup=True)
    )
