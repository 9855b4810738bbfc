"""A feature store with one row per object and feature, updated by incremental batch merges."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from functools import partial, reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boxsieve.frames import (
    KeyStats,
    broadcast_if_small,
    collect_bounded,
    run_concurrently,
    is_broadcastable,
    create_local_df,
    repartition_by_row_count,
    estimate_key_stats,
)
from boxsieve.functions.masks import WORD_BITS
from boxsieve.functions.values import is_in_ids, is_finite
from boxsieve.operators.validation import with_row_faults
from boxsieve.skew import MAX_HOT_KEYS
from boxsieve.sources.dataset import OBJECT_KEY
from boxsieve.sources.long import ValidatedDataset, pivot_onto
from boxsieve.storage import CommitLog, ScratchDir, list_partition_values, write_table

N_BUCKETS = 256
#: Compaction is triggered when a feature has more parts than this.
MAX_PARTS = 8
#: A feature's incoming rows count as a *patch* if they are at most this fraction of its stored rows.
PATCH_SHARE = 0.125

_AGREED_VALUE_SQL = "if(min(lo) = max(hi), min(lo), NULL)"


class _Part(NamedTuple):
    version: str
    n_rows: int


class _FeatureDelta(NamedTuple):
    """Summary of one feature's incoming rows. ``buckets`` is a bitmask of the buckets they touch."""

    n_rows: int
    feature: int
    buckets: int


class _MergePlan(NamedTuple):
    """The pre-merge parts, the rows with watched-column changes, and their count per feature."""

    earlier: dict[int, list[_Part]]
    rows: DataFrame
    n_rows: dict[int, int]


class FeatureLog:
    """An append-only table keyed by feature and object. Merges write only new or changed rows.

    Each feature has a few *parts*, which are listed in the latest commit and merged on read.
    A part's files are sorted by a hash *bucket* of the object id, so a small merge reads only the
    Parquet pages of its own buckets. Parts of similar size are compacted periodically, which
    rewrites each row a logarithmic number of times.
    """

    def __init__(self, commit_log: CommitLog, **how: str):
        """``how`` maps each merged column to its aggregate, min or max; the others form the key.

        This makes merges idempotent and order-independent.
        """
        self._ledger, self._how = commit_log, how
        last_commit = commit_log.last()
        self._parts = {
            f: [_Part(*part) for part in parts]
            for f, parts in last_commit.get("parts", [])
        }
        self._schema: dict | None = last_commit.get("schema")
        self._merge: _MergePlan | None = None
        #: Approximate upper bound on the number of stored rows matched by the latest merge.
        self._n_near = 0

    @property
    def feature_ids(self) -> list[int]:
        return sorted(self._parts)

    @property
    def facts(self) -> dict:
        """Metadata that every commit must record for merges to take effect."""
        return {"parts": sorted(self._parts.items()), "schema": self._schema}

    def read(self, features: Collection[int] | None = None) -> DataFrame:
        """Read the rows of ``features`` (default: all), partitioned by object."""
        return self._combine(self.entries(features))

    def read_unpartitioned(self, features: Collection[int] | None = None) -> DataFrame:
        """Like :meth:`read`, for callers that do not need the result partitioned by object.

        Keys are unique within a part, so only multi-part features are shuffled and aggregated.
        """
        parts = self._parts_of(features)
        single_parts = {
            feature: part_list
            for feature, part_list in parts.items()
            if len(part_list) == 1
        }
        combined_df = self.read(parts.keys() - single_parts.keys())
        return combined_df.unionByName(self._scan(single_parts).drop("bucket"))

    def entries(self, features: Collection[int] | None = None) -> DataFrame:
        """Like :meth:`read`, but unaggregated: one row for each part that contains the key."""
        parts = self._parts_of(features)
        return self._by_object(self._scan(parts).drop("bucket"), _n_rows(parts))

    def merge(
        self,
        df: DataFrame,
        objects: DataFrame,
        watched: Collection[str],
        census: KeyStats | None = None,
    ) -> dict[int, int]:
        """Upsert the rows of ``df`` that have a match in ``objects``.

        Returns the per-feature count of rows that are new or changed in a ``watched`` column. The
        aggregation and the join share one shuffle by object. Hot objects are pre-aggregated to one
        row per feature before it. ``census`` holds object key statistics for ``df`` or a superset
        of it, and is estimated if omitted.
        """
        df = df.withColumn("bucket", F.pmod(F.hash("object_id"), F.lit(N_BUCKETS)))
        self._schema = df.schema.jsonValue()
        df = df.filter(" AND ".join(f"{name} IS NOT NULL" for name in objects.columns))
        census, stored_df = run_concurrently(
            self._ledger.spark,
            lambda: census or estimate_key_stats(df, "object_id"),
            partial(self._stored_near, df),
        )
        if census.hot_keys:
            is_hot = F.col("object_id").isin(census.hot_keys)
            df = df.filter(~is_hot).unionByName(self._combine(df.filter(is_hot)))
        union_df = df.withColumn("stored", F.lit(False)).union(
            stored_df.withColumn("stored", F.lit(True))
        )
        n_rows = census.n_rows + self._n_near
        union_df = self._by_object(union_df, n_rows)

        def build_changed_sql(columns: Collection[str]) -> str:
            aggs = (f"{self._how[name]}({name})" for name in columns)
            return " OR ".join(
                f"NOT {agg} <=> {agg} FILTER (WHERE stored)" for agg in aggs
            )

        flags = (
            f"{build_changed_sql(self._how)} AS changed",
            f"{build_changed_sql(watched)} AS matters",
        )
        # Deduplicate objects to keep keys unique in the part. The window reuses the join's sort.
        row_number = F.row_number().over(
            Window.partitionBy(objects.columns).orderBy("object_id")
        )
        objects = (
            self._by_object(objects, n_rows)
            .withColumn("copy", row_number)
            .filter("copy = 1")
        )
        # Use a sort-merge join: a broadcast would send all objects through the driver on every merge.
        objects = objects.drop("copy").hint("merge")
        changes_df = (
            self._combine(union_df, *flags)
            .filter("changed")
            .join(objects, objects.columns)
        )
        self._merge = self._append(changes_df.drop("changed"))
        self._compact()
        return self._merge.n_rows

    def revisions(
        self, changed_features: Collection[int], features: Collection[int]
    ) -> DataFrame:
        """Read ``features`` for the objects that the last merge updated in ``changed_features``.

        ``stored`` is true for pre-merge rows and false for the merge's own ``changed_features``
        rows. The result is partitioned by object.
        """
        previous_parts, changes_df, n_rows = self._merge
        updates_df = changes_df.filter(is_in_ids("feature", changed_features))
        bounds_df = updates_df.agg(
            F.collect_set("bucket"), F.min("object_id"), F.max("object_id")
        )
        buckets, *id_range = bounds_df.first()
        stored_df = self._scan({f: previous_parts.get(f, []) for f in features})
        stored_df = stored_df.filter(is_in_ids("bucket", buckets)).filter(
            F.col("object_id").between(*id_range)
        )
        n_updates = sum(map(n_rows.get, changed_features))
        object_ids_df = broadcast_if_small(updates_df.select("object_id"), n_updates)
        stored_df = stored_df.join(object_ids_df, "object_id", "left_semi")
        updates_df = updates_df.select(stored_df.columns).withColumn(
            "stored", F.lit(False)
        )
        union_df = stored_df.withColumn("stored", F.lit(True)).union(updates_df)
        return self._by_object(union_df, n_updates * (len(features) + 1))

    def _by_object(self, df: DataFrame, n_rows: int) -> DataFrame:
        excluded = {*self._how, "feature_id", "bucket", "stored"}
        return repartition_by_row_count(
            df, n_rows, *(name for name in df.columns if name not in excluded)
        )

    def _compact(self) -> None:
        """Compact the newest parts of each feature with too many, stopping at a much larger part."""
        to_compact = {}
        for feature, parts in self._parts.items():
            if len(parts) > MAX_PARTS:
                latest = to_compact[feature] = [parts.pop(), parts.pop()]
                while parts and parts[-1].n_rows <= 2 * sum(
                    part.n_rows for part in latest
                ):
                    latest.append(parts.pop())
        if to_compact:
            df = self._by_object(self._scan(to_compact), _n_rows(to_compact))
            self._append(self._combine(df, "false AS matters"))

    def _stored_near(self, df: DataFrame) -> DataFrame:
        """Read the stored rows that could match ``df``, pruning most others.

        Late rows usually arrive alongside a large batch of other features. Patched features are
        therefore pruned to their own buckets and semi-joined to the incoming keys before the
        shuffle. This applies to as many patches as fit in one broadcast, smallest first.
        """
        if not self._parts:
            return self._scan({})
        deltas = _arrivals(df.filter(is_in_ids("feature_id", self._parts)))
        n_stored = {
            f: sum(part.n_rows for part in parts) for f, parts in self._parts.items()
        }
        patches = [
            delta
            for delta in deltas
            if delta.n_rows <= PATCH_SHARE * n_stored[delta.feature]
        ]
        cumulative_counts = accumulate(delta.n_rows for delta in patches)
        patches = {
            delta
            for delta, n in zip(patches, cumulative_counts)
            if is_broadcastable(2 * n)
        }
        self._n_near = sum(
            delta.n_rows if delta in patches else n_stored[delta.feature]
            for delta in deltas
        )
        stored_df = self._scan_buckets(
            [delta for delta in deltas if delta not in patches]
        )
        if not patches:
            return stored_df
        keys_df = df.filter(
            is_in_ids("feature_id", [delta.feature for delta in patches])
        )
        keys_df = F.broadcast(keys_df.select("object_id", "feature_id"))
        return stored_df.unionByName(
            self._scan_buckets(patches).join(keys_df, keys_df.columns, "left_semi")
        )

    def _scan_buckets(self, deltas: Collection[_FeatureDelta]) -> DataFrame:
        bucket_mask = reduce(or_, (delta.buckets for delta in deltas), 0)
        stored_df = self._scan(self._parts_of([delta.feature for delta in deltas]))
        return stored_df.filter(
            is_in_ids("bucket", [n for n in range(N_BUCKETS) if bucket_mask >> n & 1])
        )

    def _combine(self, df: DataFrame, *extra_aggs: str) -> DataFrame:
        key_columns = [
            name for name in df.columns if name not in {*self._how, "stored"}
        ]
        aggs = [f"{how}({name}) AS {name}" for name, how in self._how.items()]
        return df.groupBy(key_columns).agg(*map(F.expr, [*aggs, *extra_aggs]))

    def _append(self, df: DataFrame) -> _MergePlan:
        """Write ``df`` as new parts. Its ``matters`` column flags watched-column changes."""
        previous_parts = {
            feature: list(parts) for feature, parts in self._parts.items()
        }
        version = self._ledger.new_version()
        df = df.withColumn("feature", F.col("feature_id"))
        # Rebalance so tasks don't each write a small file per feature. Large partitions are split.
        df = df.hint("rebalance", "feature")
        # A bucket rarely fills a page, so also sorting by object would barely improve data skipping.
        df = df.sortWithinPartitions("feature", "bucket")
        written_df = write_table(df, self._ledger.path(version), ["feature"])
        counts = written_df.groupBy("feature").agg(F.count("*"), F.count_if("matters"))
        counts = sorted(collect_bounded(counts, "features"))
        for feature, n_rows, _ in counts:
            self._parts.setdefault(feature, []).append(_Part(version, n_rows))
        return _MergePlan(
            previous_parts,
            written_df.filter("matters"),
            {f: n for f, _, n in counts if n},
        )

    def _parts_of(self, features: Collection[int] | None) -> dict[int, list[_Part]]:
        return (
            self._parts
            if features is None
            else {f: self._parts.get(f, []) for f in features}
        )

    def _scan(self, parts: Mapping[int, list[_Part]]) -> DataFrame:
        if self._schema is None:
            raise FileNotFoundError(f"nothing has been stored in {self._ledger.root}")
        spark = self._ledger.spark
        schema = StructType.fromJson(self._schema)
        part_paths = [
            f"{part.version}/feature={f}" for f in sorted(parts) for part in parts[f]
        ]
        if not part_paths:
            return create_local_df(spark, [], schema.toDDL())
        return spark.read.schema(schema).parquet(*map(self._ledger.path, part_paths))


def _n_rows(parts: Mapping[int, list[_Part]]) -> int:
    return sum(part.n_rows for part_list in parts.values() for part in part_list)


def _arrivals(df: DataFrame) -> list[_FeatureDelta]:
    """Return each feature's row count and bucket bitmask, sorted by ascending row count."""
    offsets = range(0, N_BUCKETS, WORD_BITS)
    bit_template = f"if(bucket - bucket % {WORD_BITS} = {{}}, shiftleft(1L, bucket % {WORD_BITS}), 0L)"
    word_aggs = (F.bit_or(F.expr(bit_template.format(offset))) for offset in offsets)
    totals = collect_bounded(
        df.groupBy("feature_id").agg(F.count("*"), *word_aggs), "features"
    )
    return sorted(
        _FeatureDelta(
            n,
            f,
            sum(word % 2**WORD_BITS << offset for offset, word in zip(offsets, words)),
        )
        for f, n, *words in totals
    )


def _compute_batch_census(df: DataFrame) -> KeyStats:
    """Estimate object key statistics once for the merge and the quarantine, counting null ids."""

    def get_non_null_ids(keys: Collection[Row]) -> list:
        return [key.object_id for key in keys if key.object_id is not None]

    # Wrap the id in a struct, which is non-null even when the id is null.
    stats = estimate_key_stats(
        df.selectExpr("struct(object_id) AS key"), "key", MAX_HOT_KEYS
    )
    return KeyStats(
        stats.n_rows,
        get_non_null_ids(stats.hot_keys),
        get_non_null_ids(stats.frequent_keys),
    )


class FeatureStore:
    """One validated value per object and feature, updated incrementally in batches.

    Stores the minimum and maximum value ever received for each key. While they are equal, that is
    the value. Once they differ, the key is in conflict and its value is permanently excluded.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.ledger = CommitLog(spark, folder)
        self._log = FeatureLog(self.ledger, lo="min", hi="max", arrived_at="min")

    def merge(self, batch_id: object, df: DataFrame, objects: DataFrame) -> None:
        """Merge one delivery of (object_id, feature_id, value, label, arrived_at), all or nothing.

        ``delivery`` names it. If it was merged before, only the rows added since have any effect.
        """
        is_replay = self.ledger.has(batch_id)
        quarantined_df = (
            self.ledger.appended("rejected", batch_id) if is_replay else None
        )
        self.prepare(df, objects, quarantined_df)
        self.commit(batch_id)

    def prepare(
        self, df: DataFrame, objects: DataFrame, quarantined_df: DataFrame | None = None
    ) -> dict[int, int]:
        """Stage the files of a merge, and return the changed-value count of each affected feature.

        The files are visible to this instance immediately, and to others after :meth:`commit`.
        Rejected rows that are already in ``quarantined_df`` are not written again.
        """
        valid_df = df.filter(
            f"feature_id IS NOT NULL AND {is_finite('value')}"
        ).selectExpr(
            "object_id",
            "feature_id",
            "label",
            "value AS lo",
            "value AS hi",
            "arrived_at",
        )
        key_stats = _compute_batch_census(df)

        def merge_valid() -> list[int]:
            return self._log.merge(
                valid_df, objects, watched=["lo", "hi"], census=key_stats
            )

        def write_rejected() -> None:
            rejected_df = with_row_faults(df, objects, key_stats).filter(
                "cause IS NOT NULL"
            )
            if quarantined_df is not None:
                rejected_df = rejected_df.exceptAll(quarantined_df)
            self.ledger.write("rejected", rejected_df)

        return run_concurrently(self.ledger.spark, merge_valid, write_rejected)[0]

    def commit(
        self, batch_id: object, tables: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Commit a prepared merge, together with any tables derived from it."""
        self.ledger.commit(tables, key=batch_id, **self._log.facts)

    def values(self, features: Collection[int] | None = None) -> DataFrame:
        """Read object_id, feature_id, value, label and first_arrived_at."""
        consistent_df = self._log.read_unpartitioned(features).filter("lo = hi")
        return consistent_df.selectExpr(
            "object_id",
            "feature_id",
            "lo AS value",
            "label",
            "arrived_at AS first_arrived_at",
        )

    def revisions(
        self, changed_features: Collection[int], features: Collection[int]
    ) -> DataFrame:
        """Return values before and after the prepared merge's updates to ``changed_features``.

        Returns object_id, label, feature_id, before and after, for all ``features`` of the affected
        objects. Other objects are read only if they are in the same Parquet pages.
        """
        df = self._log.revisions(changed_features, features)
        lo = "min(lo) FILTER (WHERE stored)"
        hi = "max(hi) FILTER (WHERE stored)"
        return df.groupBy(*OBJECT_KEY, "feature_id").agg(
            F.expr(f"if({lo} = {hi}, {lo}, NULL) AS before"),
            F.expr(f"{_AGREED_VALUE_SQL} AS after"),
        )

    def dataset(self, objects: DataFrame) -> ValidatedDataset:
        return _StoredDataset(objects, self, self._log)

    def quarantine(self) -> DataFrame:
        """Read the rejected rows with their cause. A conflict appears as its min and max values."""
        conflict_ranges_df = self._log.read().filter("lo < hi")
        conflicts_df = conflict_ranges_df.selectExpr(
            "* EXCEPT (lo, hi)",
            "explode(array(lo, hi)) AS value",
            "'conflicting' AS cause",
        )
        return self.ledger.appended("rejected").unionByName(
            conflicts_df, allowMissingColumns=True
        )


class _StoredDataset(ValidatedDataset):
    """A dataset backed by a feature store. One aggregation both pivots values and merges parts."""

    def __init__(self, objects: DataFrame, store: FeatureStore, log: FeatureLog):
        super().__init__(objects, log.feature_ids, store.values)
        self._log = log

    def wide(self, features: Collection[int]) -> DataFrame:
        return pivot_onto(
            self.objects, self._log.entries(features), features, _AGREED_VALUE_SQL
        )


def split_by_day(df: DataFrame, scratch: ScratchDir) -> Iterator[tuple[str, DataFrame]]:
    """Yield each value of the date column ``day`` with its rows, in order, from a single scan."""
    path = scratch.new_path()
    # Each write task sorts its rows by day, so rebalance to give it less than a full input split.
    df.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    reader = df.sparkSession.read.schema(df.drop("day").schema)
    for day in list_partition_values(df.sparkSession, path, "day"):
        yield day, reader.parquet(f"{path}/day={day}")


def load_by_day(df: DataFrame, objects: DataFrame, folder: str) -> FeatureStore:
    """Merge ``df`` into the store in ``folder``, one calendar day of ``arrived_at`` at a time.

    Reloading a day is idempotent: only rows added since the previous load have any effect.
    """
    store = FeatureStore(df.sparkSession, folder)
    with ScratchDir(df.sparkSession) as scratch:
        objects = scratch.write(objects)
        for day, batch_df in split_by_day(
            df.selectExpr("*", "date(arrived_at) AS day"), scratch
        ):
            store.merge(day, batch_df, objects)
        if not store.ledger.last():
            store.merge("empty", df, objects)
    return store
