"""Online feature selection: features arrive one at a time and each is evaluated once."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from boxsieve.frames import broadcast_if_small, create_local_df
from boxsieve.functions.values import format_id_list
from boxsieve.operators.dependency import feature_relevance
from boxsieve.operators.table import DecisionTable
from boxsieve.plans.rules import Decision, SelectionRules, Selection
from boxsieve.plans.runs import SelectionRun, complete_runs, complete_run_in_pages
from boxsieve.sources.dataset import Dataset
from boxsieve.storage import CommitLog, ScratchDir, materialize

log = logging.getLogger(__name__)

TRACE_SCHEMA = (
    "feature_id bigint, relevance double, threshold double, action string, kept boolean,"
    " removed string, dependency double, n_selected bigint"
)


def selected_features(spark: SparkSession, selection: Selection) -> DataFrame:
    """Return feature_id, relevance and the joint dependency per selected feature, ordered by id."""
    rows = (
        (*member, selection.dependency)
        for member in sorted(selection.relevance.items())
    )
    schema = "feature_id bigint, relevance double, dependency double"
    return create_local_df(spark, rows, schema).coalesce(1)


def decision_trace(spark: SparkSession, decisions: Iterable[Decision]) -> DataFrame:
    """Return one row per evaluated feature, with the fields of :class:`Decision`."""
    return create_local_df(spark, decisions, TRACE_SCHEMA).coalesce(1)


@dataclass(frozen=True)
class SelectionResult:
    """The result of a completed selection."""

    selection: Selection
    #: See :func:`selected_features`.
    selected: DataFrame
    #: See :func:`decision_trace`.
    trace: DataFrame
    #: n_objects, n_passes and elapsed_seconds. Long-format input adds n_rows, n_values and their
    #: difference, n_repeated_or_left_out, which ``jobs.select_with_report`` breaks down.
    report: dict[str, float]


@dataclass(frozen=True)
class InputVersion:
    """Input fingerprints, used to determine which checkpointed decisions are still valid."""

    #: Fingerprint of the data that all decisions depend on.
    common: str
    #: Per-feature fingerprints, where each feature's data can be fingerprinted separately.
    features: Mapping[int, str] = field(default_factory=dict)

    def first_change(self, other: InputVersion) -> float:
        """Return the smallest feature id whose decision may differ between two versions."""
        if self.common != other.common:
            return -math.inf
        changed = self.features.items() ^ other.features.items()
        return min((feature for feature, _ in changed), default=math.inf)


def select_features(
    data: Dataset,
    output: str | None = None,
    *,
    restarts: int = 3,
    seed: int = 42,
    relevance: DataFrame | None = None,
    version: InputVersion | None = None,
) -> SelectionResult:
    """Select a small set of features that separates the classes, evaluating them by ascending id.

    If ``output`` is given, decisions are checkpointed to that folder as they are finalized, and the
    ``selected`` and ``trace`` tables are committed there at the end. A later run reuses the
    decisions that are still valid for its input ``version``: by default, all of them if the dataset
    fingerprint is unchanged and none otherwise. An interrupted job therefore resumes, and the
    result always matches a run from scratch.

    ``relevance`` may supply (feature_id, relevance) for all non-empty features. Those that score
    too low are then never loaded. Long-format input with more features than fit in one load is
    cleaned once and scored up front.
    """
    start_time = time.monotonic()
    commit_log = None if output is None else CommitLog(data.spark, output)
    if commit_log and not version:
        version = InputVersion(data.fingerprint())

    with ScratchDir(data.spark) as scratch:
        cleaned, is_raw = data, data.wide_is_costly and relevance is None
        if is_raw and len(data.inspected().feature_ids) > data.features_per_load:
            cleaned = data.cleaned(scratch)
            relevance = feature_relevance(cleaned)
        has_scores = relevance is not None
        run = SelectionRun(
            [] if has_scores else data.feature_ids, SelectionRules(restarts, seed)
        )
        run.records_irrelevant = not has_scores
        with DecisionTable(cleaned) as table:
            if commit_log:
                _resume_with_checkpointing(run, table, commit_log, version)
            if has_scores:
                scores_df = materialize(relevance.select("feature_id", "relevance"))
                complete_run_in_pages(table, run, scores_df)
            else:
                complete_runs(table, [run])
        trace_df = decision_trace(data.spark, run.decisions)
        if has_scores:
            trace_df = irrelevant_trace(scores_df, run.decisions).unionByName(trace_df)
        n_values = (
            sum(table.n_values.values()) if cleaned is data else cleaned.cells().count()
        )
    report = {
        "n_objects": table.cohorts[0].n_objects,
        **data.cleaning_report(n_values),
        "n_passes": table.n_passes,
        "elapsed_seconds": time.monotonic() - start_time,
    }
    log.info("selected features %s: %s", sorted(run.selection.members), report)

    selected_df = selected_features(data.spark, run.selection)
    if commit_log:
        commit_log.commit({"selected": selected_df, "trace": trace_df}, report=report)
    return SelectionResult(run.selection, selected_df, trace_df, report)


def read_selected_features(spark: SparkSession, output: str) -> DataFrame:
    """Read the feature ids from the latest ``selected`` table in ``output``, in ascending order."""
    return (
        CommitLog(spark, output)
        .table("selected")
        .select("feature_id")
        .orderBy("feature_id")
    )


def irrelevant_trace(scores_df: DataFrame, decisions: Iterable[Decision]) -> DataFrame:
    """Build trace rows for the scored features that failed the relevance threshold.

    Assumes features arrive by ascending id. Of the ``decisions`` on the other features, only the
    few that changed the selection are needed.
    """
    changes = [decision for decision in decisions if decision.kept]
    states = [(0, 0.0, 0)]
    states += (
        (step, decision.dependency, decision.n_selected)
        for step, decision in enumerate(changes, 1)
    )
    schema = "step int, dependency double, n_selected bigint"
    lookup_df = broadcast_if_small(
        create_local_df(scores_df.sparkSession, states, schema), 3 * len(states)
    )
    ids_expr = f"cast(array({format_id_list(decision.feature_id for decision in changes)}) AS ARRAY<BIGINT>)"
    return (
        scores_df.selectExpr(
            "*", f"size(filter({ids_expr}, id -> id < feature_id)) AS step"
        )
        .join(lookup_df, "step")
        .selectExpr(
            "feature_id",
            "relevance",
            "dependency / greatest(n_selected, 1) AS threshold",
            "'irrelevant' AS action",
            "false AS kept",
            "'' AS removed",
            "dependency",
            "n_selected",
        )
        .filter("relevance <= threshold")
    )


def _resume_with_checkpointing(
    run: SelectionRun,
    table: DecisionTable,
    commit_log: CommitLog,
    version: InputVersion,
) -> None:
    """Restore the checkpointed decisions that are still valid, and checkpoint subsequent ones."""
    config = {**asdict(run.rules), "records_irrelevant": run.records_irrelevant}

    def save_checkpoint(decisions: list[Decision]) -> None:
        commit_log.commit(
            setting=config,
            version=[version.common, sorted(version.features.items())],
            n_earlier=len(run.decisions) - len(decisions),
            decisions=[
                (decision, table.n_values.get(decision.feature_id, 0))
                for decision in decisions
            ],
        )

    run.on_progress = save_checkpoint
    checkpoints = [commit for commit in commit_log.history() if "n_earlier" in commit]
    saved_decisions = []
    if not checkpoints:
        return
    saved_config, (common, features) = (
        checkpoints[-1]["setting"],
        checkpoints[-1]["version"],
    )
    if not asdict(run.rules).items() <= saved_config.items():
        raise ValueError(f"{commit_log.root} holds another run, with {saved_config}")
    for checkpoint in checkpoints:
        saved_decisions[checkpoint["n_earlier"] :] = [
            (Decision(*row), n) for row, n in checkpoint["decisions"]
        ]
    first_changed_id = version.first_change(InputVersion(common, dict(features)))
    valid_decisions = dict(
        takewhile(lambda entry: entry[0].feature_id < first_changed_id, saved_decisions)
    )
    if valid_decisions and saved_config == config:
        run.decisions, run.selection = list(valid_decisions), Selection.after(
            list(valid_decisions)
        )
        run.pending = [f for f in run.pending if f > run.decisions[-1].feature_id]
        table.n_values.update(
            (decision.feature_id, n) for decision, n in valid_decisions.items()
        )
