"""Skew-resistant joins and group aggregates for data where one key has a large share of the rows.

Each key's rows are distributed across ``N_SALTS`` salt values. The other side is replicated only
for the salts that occur, so the many low-frequency keys add almost no overhead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from boxsieve.frames import (
    HOT_KEY_SAMPLE_RATE,
    KeyStats,
    fits_one_task,
    is_broadcastable,
    repartition_by_row_count,
)
from boxsieve.functions.values import quoted

N_SALTS = 256
MAX_HOT_KEYS = 1024
MAX_BROADCAST_BYTES = 128 << 20
_SALT_COLUMN = "_skew_salt"


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group to one partition.

    ``salt_cols`` names columns that vary within a group. Rows with a null key are dropped.
    """
    salted_df = _with_salt(df, salt_cols)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    totals_df = salted_df.groupBy(*keys).agg(
        *agg_exprs, F.collect_set(_SALT_COLUMN).alias(_SALT_COLUMN)
    )
    return salted_df.join(
        totals_df.withColumn(_SALT_COLUMN, F.explode(_SALT_COLUMN)),
        [*keys, _SALT_COLUMN],
    ).drop(_SALT_COLUMN)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` of any size with few rows per key.

    ``salt_cols`` names columns that vary within a key. ``how`` must be an inner or left join.
    """
    salted_df = _with_salt(df, salt_cols)
    replicated_df = (
        salted_df.select(*keys, _SALT_COLUMN).distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def hot_key_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    narrow: bool = False,
    census: KeyStats | None = None,
) -> DataFrame:
    """Like :func:`salted_join`, but for data where a key's rows may be exact duplicates.

    Hot keys are detected by sampling. Their salt also includes the source partition id, and
    ``lookup_df`` is replicated across all their salts. Sampling never affects the result.
    Set ``narrow`` for rows of only a few numbers, to partition by row count instead of byte size.

    For a single join key, pass key statistics listing the hot keys as ``census`` to skip sampling.
    Null is then treated as a hot key.
    """
    if census is None:
        n_rows, is_hot_key = _detect_hot_keys(df, lookup_df, keys)
    else:
        (key,) = map(F.col, keys)
        n_rows = census.n_rows
        is_hot_key = key.isNull() | key.isin(list(census.frequent_keys))

    row_salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), F.lit(N_SALTS))
    all_salts = F.sequence(F.lit(0), F.when(is_hot_key, N_SALTS - 1).otherwise(0))
    salted_df = df.withColumn(_SALT_COLUMN, F.when(is_hot_key, row_salt).otherwise(0))
    if narrow and not fits_one_task(n_rows):
        salted_df = repartition_by_row_count(salted_df, n_rows, *keys, _SALT_COLUMN)
    replicated_df = lookup_df.withColumn(_SALT_COLUMN, F.explode(all_salts))
    return salted_df.join(replicated_df, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str] | None = None,
    how: str = "inner",
    max_values: int | None = None,
    narrow: bool = False,
) -> DataFrame:
    """Like :func:`salted_join`, but broadcast ``lookup_df`` if it is small.

    ``max_values`` is an upper bound on its number of values; if omitted, its size is measured first.
    Without ``salt_cols``, a large table falls back to :func:`hot_key_join`, which receives ``narrow``.
    """
    can_broadcast = (
        _measure_table_bytes(lookup_df) <= MAX_BROADCAST_BYTES
        if max_values is None
        else is_broadcastable(max_values)
    )
    if can_broadcast:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    if salt_cols is None:
        return hot_key_join(df, lookup_df, keys, how, narrow)
    return salted_join(df, lookup_df, keys, salt_cols, how)


def _detect_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[int, Column]:
    """Sample ``df`` and return its estimated row count and a predicate that matches its hot keys."""
    # Cast to a common type so that equal keys have the same hash on both sides.
    key_schema = df.select(*keys).union(lookup_df.select(*keys)).schema
    key_hash = F.xxhash64(*(F.col(key.name).cast(key.dataType) for key in key_schema))
    sample_df = df.select(key_hash.alias("digest")).sample(
        fraction=HOT_KEY_SAMPLE_RATE, seed=0
    )
    key_counts_df = (
        sample_df.rollup("digest").count().filter("count > 1").orderBy(F.desc("count"))
    )
    counts = dict(key_counts_df.take(MAX_HOT_KEYS + 1))
    n_rows = round(counts.pop(None, 0) / HOT_KEY_SAMPLE_RATE)
    return n_rows, key_hash.isin(list(counts))


def _measure_table_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` in bytes in row format, reading only variable-length columns."""
    sizes = [F.lit(8 * len(df.columns))]
    for field in df.schema:
        column = F.col(quoted(field.name))
        if isinstance(field.dataType, StringType | BinaryType):
            sizes.append(F.zeroifnull(F.octet_length(column)))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            sizes.append(F.zeroifnull(F.octet_length(F.to_json(column))))
    return df.agg(F.sum(sum(sizes))).first()[0] or 0


def _with_salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    return df.withColumn(_SALT_COLUMN, F.pmod(F.hash(*salt_cols), F.lit(N_SALTS)))
