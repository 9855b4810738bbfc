"""Streaming jobs over probes (one complete feature per row) for a fixed set of samples.

A probe may be redelivered at any time, so Spark's state store retains every id for deduplication.
Unless the session configures another provider, that state is kept in RocksDB, not on the heap.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxsieve.frames import session_setting
from boxsieve.functions.values import is_in_ids
from boxsieve.operators.probes import measure_probes
from boxsieve.plans.assay import ProbeSelector, with_relevance
from boxsieve.plans.rules import DEFAULT_RULES, SelectionRules, Selection
from boxsieve.plans.selector import decision_trace, selected_features
from boxsieve.sources.assay import PROBE_SCHEMA, Samples
from boxsieve.storage import CommitLog
from boxsieve.streaming.files import read_parquet_stream
from boxsieve.streaming.sinks import (
    start_append_sink,
    read_appended_rows,
    start_batch_commit_sink,
)

_ROCKSDB_STATE_STORE = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)
_ARRIVAL_MICROS_SQL = (
    "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', arrived_at)"
)


def read_probe_stream(
    spark: SparkSession, path: str, schema: str = PROBE_SCHEMA
) -> DataFrame:
    """Stream probes from Parquet files under ``path``, recursively."""
    return read_parquet_stream(spark, path, schema)


def start_probe_scores(
    probes: DataFrame, samples: Samples, folder: str, drain: bool = False
) -> StreamingQuery:
    """Write relevance and information scores for each non-empty probe, deduplicated by id."""
    scores_df = measure_probes(
        probes, samples, ["relevance", "information"], ["probe_id"]
    )
    with session_setting(probes.sparkSession, *_ROCKSDB_STATE_STORE):
        return start_append_sink(scores_df.dropDuplicates(["probe_id"]), folder, drain)


def read_probe_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the scores written by :func:`start_probe_scores`."""
    return read_appended_rows(
        spark, folder, "probe_id bigint, relevance double, information double"
    )


def start_probe_selection(
    probes: DataFrame,
    samples: Samples,
    folder: str,
    rules: SelectionRules = DEFAULT_RULES,
    drain: bool = False,
) -> StreamingQuery:
    """Evaluate each probe for selection once, ordered by batch, then ``arrived_at``, then id.

    Each batch replaces the ``selected`` table and appends to ``decisions``. The selected probes'
    values are saved in the commit metadata, so earlier batches are never reread.
    """
    sort_columns = ["instant", "probe_id"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        commit_log = CommitLog(spark, folder)
        last_commit = commit_log.last()
        values = {
            probe: np.array(row, float) for probe, row in last_commit.get("values", [])
        }
        selection = Selection.from_json(last_commit.get("selection"))
        selector = ProbeSelector(samples, rules, selection, values)
        decisions_df = selector.advance(batch_df, sort_columns)
        commit_log.commit(
            {
                "selected": selected_features(spark, selector.selection),
                "decisions": decisions_df,
            },
            key=batch_id,
            selection=selector.selection.to_json(),
            values=[(probe, row.tolist()) for probe, row in selector.values.items()],
        )

    scored_df = with_relevance(
        probes.withColumn("instant", F.expr(_ARRIVAL_MICROS_SQL)), samples, sort_columns
    )
    candidates_df = scored_df.filter("relevance > 0").dropDuplicates(["probe_id"])
    with session_setting(probes.sparkSession, *_ROCKSDB_STATE_STORE):
        return start_batch_commit_sink(candidates_df, folder, drain, process_batch)


def read_probe_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the decisions of :func:`start_probe_selection` for probes passing the relevance filter.

    Returns probe_id, action, kept, dependency, n_selected, and in_final (currently selected).
    """
    commit_log = CommitLog(spark, folder)
    selected_ids = Selection.from_json(commit_log.last().get("selection")).members
    decisions_df = (
        commit_log.appended("decisions")
        if commit_log.last()
        else decision_trace(spark, [])
    )
    return decisions_df.selectExpr(
        "feature_id AS probe_id",
        "action",
        "kept",
        "dependency",
        "n_selected",
        f"{is_in_ids('feature_id', selected_ids)} AS in_final",
    )
