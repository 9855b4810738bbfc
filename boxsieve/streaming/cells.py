"""Streaming jobs over long-format feature rows for a fixed set of objects.

Late data is never dropped, because any row may conflict with an arbitrarily old value. There is
therefore no watermark. State is stored in a table organized by feature, to which each micro-batch
appends only its changes. A snapshot of the objects is saved alongside it on the job's first run.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxsieve.frames import broadcast_if_small
from boxsieve.functions.values import is_in_ids
from boxsieve.operators.statistics import class_statistics
from boxsieve.plans.live import LiveSelection
from boxsieve.plans.rules import DEFAULT_RULES, SelectionRules, Selection
from boxsieve.plans.selector import selected_features
from boxsieve.plans.store import FeatureLog, FeatureStore
from boxsieve.sources.long import CELL_SCHEMA
from boxsieve.storage import CommitLog
from boxsieve.streaming.files import read_parquet_stream
from boxsieve.streaming.sinks import start_batch_commit_sink


def read_cell_stream(
    spark: SparkSession, path: str, schema: str = CELL_SCHEMA
) -> DataFrame:
    """Stream feature rows from Parquet files under ``path``, recursively."""
    return read_parquet_stream(spark, path, schema)


def start_selection(
    rows: DataFrame,
    objects: DataFrame,
    folder: str,
    rules: SelectionRules = DEFAULT_RULES,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain the ``selected`` and ``trace`` tables to match a selection over all rows so far.

    Rows are stored on arrival and may be out of order. Processing is incremental: duplicates do not
    trigger reselection, and a few late values only adjust the saved counts (see ``plans.live``).
    """
    objects = _get_or_create_object_snapshot(objects, folder)
    selection = LiveSelection(CommitLog(rows.sparkSession, folder), objects, rules)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = FeatureStore(batch_df.sparkSession, folder)
        changes = store.prepare(batch_df, objects)
        needs_update = changes or not store.ledger.last()
        store.commit(
            batch_id, selection.follow(store, changes) if needs_update else None
        )

    return start_batch_commit_sink(rows, folder, drain, process_batch)


def read_current_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Read the features selected by :func:`start_selection`; empty before its first batch."""
    commit_log = CommitLog(spark, folder)
    return (
        commit_log.table("selected")
        if commit_log.last()
        else selected_features(spark, Selection())
    )


def start_class_statistics(
    rows: DataFrame, objects: DataFrame, folder: str, drain: bool = False
) -> StreamingQuery:
    """Maintain the ``statistics`` table: feature_id, label, n_values, lo, hi, center.

    A retracted value may have been the min or max, so changed features are fully re-aggregated.
    """
    objects = _get_or_create_object_snapshot(objects, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = FeatureStore(batch_df.sparkSession, folder)
        changes = store.prepare(batch_df, objects)
        updates_df = class_statistics(store.values(changes))
        store.commit(
            batch_id,
            {"statistics": _upsert(store.ledger, "statistics", updates_df, changes)},
        )

    return start_batch_commit_sink(rows, folder, drain, process_batch)


def start_readiness(
    rows: DataFrame,
    objects: DataFrame,
    folder: str,
    late_hours: int = 6,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain the ``status`` table: feature_id, n_received, n_late, completed_at, waiting_for.

    An object counts as received when its first row for the feature arrives, whether or not that row
    is valid. It is late if that is more than ``late_hours`` after the feature's first arrival.
    ``completed_at`` is when the last object was received, and ``waiting_for`` is the lowest
    incomplete feature id up to and including this one.
    """
    objects = _get_or_create_object_snapshot(objects, folder)
    n_objects = objects.count()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_log = CommitLog(batch_df.sparkSession, folder)
        arrival_log = FeatureLog(commit_log, arrived_at="min")
        arrivals_df = batch_df.select("feature_id", "object_id", "arrived_at").dropna()
        changed_features = arrival_log.merge(
            arrivals_df, objects.select("object_id"), watched=["arrived_at"]
        )

        received_df = arrival_log.read(changed_features)
        deadline = F.expr(f"min(arrived_at) + INTERVAL {late_hours} HOURS AS deadline")
        deadlines_df = received_df.groupBy("feature_id").agg(deadline)
        updates_df = (
            received_df.join(
                broadcast_if_small(deadlines_df, 2 * len(changed_features)),
                "feature_id",
            )
            .groupBy("feature_id")
            .agg(
                F.expr("count(*) AS n_received"),
                F.expr("count_if(arrived_at > deadline) AS n_late"),
                F.expr(
                    f"if(count(*) = {n_objects}L, max(arrived_at), NULL) AS completed_at"
                ),
            )
        )
        status_df = _upsert(commit_log, "status", updates_df, changed_features)
        first_incomplete = (
            status_df.filter("completed_at IS NULL").agg(F.min("feature_id")).scalar()
        )
        waiting_for = F.when(first_incomplete <= F.col("feature_id"), first_incomplete)
        tables = {"status": status_df.withColumn("waiting_for", waiting_for)}
        commit_log.commit(tables, key=batch_id, **arrival_log.facts)

    return start_batch_commit_sink(rows, folder, drain, process_batch)


def _get_or_create_object_snapshot(objects: DataFrame, folder: str) -> DataFrame:
    """Return the snapshot of the objects in ``folder``, creating it on the job's first run."""
    commit_log = CommitLog(objects.sparkSession, f"{folder}/objects")
    if not commit_log.last():
        commit_log.commit({"objects": objects})
    return commit_log.table("objects")


def _upsert(
    commit_log: CommitLog, name: str, updates_df: DataFrame, features: Collection[int]
) -> DataFrame:
    """Return the latest version of a table with rows of ``features`` replaced by ``updates_df``."""
    if not commit_log.last():
        return updates_df
    unchanged_df = commit_log.table(name).filter(
        f"NOT {is_in_ids('feature_id', features)}"
    )
    return updates_df.unionByName(unchanged_df.select(updates_df.columns))
