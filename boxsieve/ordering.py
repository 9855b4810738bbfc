"""Global row numbering that avoids the single partition of an unpartitioned window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxsieve.frames import (
    broadcast_if_small,
    collect_bounded,
    fits_one_task,
    create_local_df,
    estimate_task_count,
)
from boxsieve.storage import ScratchDir

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    scratch: ScratchDir,
    n_rows: int = 0,
) -> DataFrame:
    """Add ``output_col``, the 1-based row number by ``order``, which must have no ties.

    The rows are range-partitioned, sorted and written to ``scratch``, so the numbers are stable
    across retries. Only the partition sizes are collected to the driver. If ``n_rows`` is given,
    the partition count scales with it; otherwise the session settings apply.
    """
    if fits_one_task(n_rows):
        sorted_df = df.orderBy(*order)
    else:
        partitioned_df = df.repartitionByRange(
            estimate_task_count(df.sparkSession, n_rows), *order
        )
        sorted_df = partitioned_df.sortWithinPartitions(*order)
    stored_df = scratch.write(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    stored_df = stored_df.withColumn("_range", F.shiftright(output_col, _ROW_BITS))
    partition_sizes = dict(
        sorted(collect_bounded(stored_df.groupBy("_range").count(), "sorted ranges"))
    )
    starts = accumulate(partition_sizes.values(), initial=1)
    offsets = (
        (partition, start - (partition << _ROW_BITS))
        for partition, start in zip(partition_sizes, starts)
    )
    offsets = create_local_df(df.sparkSession, offsets, "_range long, _shift long")
    joined_df = stored_df.join(
        broadcast_if_small(offsets, 2 * len(partition_sizes)), "_range"
    )
    return joined_df.withColumn(output_col, F.col(output_col) + F.col("_shift")).drop(
        "_range", "_shift"
    )
