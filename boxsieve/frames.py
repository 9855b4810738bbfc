"""Size limits for collects and broadcasts, and other small DataFrame helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from math import ceil
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_VALUES = 4_000_000
MAX_COLLECTED_ROWS = 2_000_000
MAX_CONCURRENT_ACTIONS = 8

#: Target number of narrow rows per task in an aggregation, join or sort.
ROWS_PER_TASK = 500_000
HOT_KEY_ROWS = 100_000
HOT_KEY_SAMPLE_RATE = 0.001


class TooLargeError(ValueError):
    """Raised when a metadata table (classes, features, subsets) is too large to hold in memory."""


def collect_bounded(
    frame: DataFrame, what: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small DataFrame, raising :class:`TooLargeError` if it exceeds ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    check_size(len(rows), what, limit)
    return rows


def arrow_bounded(
    frame: DataFrame, what: str, limit: int = MAX_COLLECTED_ROWS
) -> pa.Table:
    """Like :func:`collect_bounded`, but return an Arrow table."""
    table = frame.limit(limit + 1).toArrow()
    check_size(table.num_rows, what, limit)
    return table


def check_size(n_rows: int, what: str, limit: int = MAX_COLLECTED_ROWS) -> None:
    """Raise :class:`TooLargeError` if ``n_rows`` exceeds ``limit``; ``what`` describes the rows."""
    if n_rows > limit:
        raise TooLargeError(f"there are more than {limit:,} {what}")


def is_broadcastable(max_values: int) -> bool:
    """Return whether a table of at most ``max_values`` values is small enough to broadcast."""
    return max_values <= MAX_BROADCAST_VALUES


def broadcast_if_small(frame: DataFrame, max_values: int) -> DataFrame:
    """Add a broadcast hint if the DataFrame's size bound, ``max_values``, is within the limit.

    Larger inputs fall back to a shuffle join. If the keys may be skewed, use ``skew.lookup_join``.
    """
    return F.broadcast(frame) if is_broadcastable(max_values) else frame


class KeyStats(NamedTuple):
    """Estimated count of rows with a non-null key, and the hot keys that would overload a task."""

    n_rows: int
    hot_keys: list
    #: The most frequent keys, hot or not. Only populated on request.
    frequent_keys: Sequence = ()


def estimate_key_stats(frame: DataFrame, key: str, n_frequent: int = 0) -> KeyStats:
    """Estimate the distribution of ``key`` from a sample, ignoring nulls.

    Also returns up to ``n_frequent`` keys that occur more than once in the sample.
    """
    keys = frame.select(key).where(f"{key} IS NOT NULL")
    counts_df = keys.sample(fraction=HOT_KEY_SAMPLE_RATE, seed=0).rollup(key).count()
    hot_threshold, top_counts = HOT_KEY_ROWS * HOT_KEY_SAMPLE_RATE, {}
    if n_frequent:
        top_counts = dict(
            counts_df.where("count > 1").orderBy(F.desc("count")).take(n_frequent + 1)
        )
    hot_counts = {
        k: n for k, n in top_counts.items() if k is None or n >= hot_threshold
    }
    # The top keys already include every hot key, unless they are all hot and more may exist.
    if not n_frequent or len(hot_counts) > n_frequent:
        hot_and_total_df = counts_df.where(f"{key} IS NULL OR count >= {hot_threshold}")
        hot_counts = dict(collect_bounded(hot_and_total_df, "hot keys"))
    n_rows = round(hot_counts.pop(None, 0) / HOT_KEY_SAMPLE_RATE)
    return KeyStats(n_rows, list(hot_counts), [k for k in top_counts if k is not None])


def fits_one_task(n_rows: int) -> bool:
    """Return whether ``n_rows`` rows fit in one task, so that any partition count is safe."""
    return n_rows <= ROWS_PER_TASK


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for ``n_rows`` rows, rounded up to a multiple of the core count."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * ceil(n_rows / (n_cores * ROWS_PER_TASK))


def repartition_by_row_count(frame: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``n_rows``.

    Spark sizes partitions by compressed bytes, which underestimates numeric data, and never
    exceeds the session's configured number of shuffle partitions.
    """
    if fits_one_task(n_rows):
        return frame.repartition(*keys)
    return frame.repartition(estimate_task_count(frame.sparkSession, n_rows), *keys)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid running a Python task."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_column_type(frame: DataFrame, name: str) -> str:
    """Return the SQL type of a column."""
    return frame.schema[name].dataType.simpleString()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a Spark config for the duration of a ``with`` block, unless it is already set."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(actions) < 2:
        return [action() for action in actions]
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(make_inheritable(action)) for action in actions]
        return [future.result() for future in futures]
