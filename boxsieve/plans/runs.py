"""Selection run state and the functions that execute runs against a decision table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from boxsieve.operators.rehearsal import SpeculativeEvaluator, Search
from boxsieve.operators.table import DecisionTable
from boxsieve.plans.rules import DEFAULT_RULES, Decision, SelectionRules, Selection

# When predicting which features will pass the relevance threshold, allow for this many weak additions.
GROWTH_ALLOWANCE = 6
PAGE_FEATURES = 50_000


@dataclass
class SelectionRun:
    """The state of an in-progress selection."""

    #: The features still to be evaluated, in arrival order.
    pending: Sequence[int]
    rules: SelectionRules = DEFAULT_RULES
    #: Index of the table cohort that this run selects features for.
    cohort: int = 0
    selection: Selection = field(default_factory=Selection)
    decisions: list[Decision] = field(default_factory=list)
    #: Precomputed relevance scores. Features that score too low are never loaded.
    relevance: Mapping[int, float] = field(default_factory=dict)
    #: Whether ``decisions`` also records features that fail the relevance threshold.
    records_irrelevant: bool = True
    #: Callback invoked with each batch of newly finalized decisions.
    on_progress: Callable[[list[Decision]], None] | None = None

    def upcoming(self, limit: int) -> frozenset[int]:
        """Return the selected features plus the next ``limit`` likely to pass the threshold.

        Dependency never decreases and is at least the relevance of every earlier feature. If the
        threshold drops further than predicted, :meth:`advance` stops and another load follows.
        """
        candidates: list[int] = []
        dependency = self.selection.dependency
        for feature in self.pending:
            if len(candidates) == limit:
                break
            estimated_size = len(self.selection.relevance) + min(
                len(candidates), GROWTH_ALLOWANCE
            )
            relevance = self.relevance.get(feature)
            if relevance is None or relevance > dependency / max(estimated_size, 1):
                candidates.append(feature)
                dependency = max(dependency, relevance or 0.0)
        return self.selection.members.union(candidates)

    def advance(self, evaluator: SpeculativeEvaluator) -> None:
        """Evaluate pending features as far as the load allows, keeping non-speculative results."""
        selection = self.selection
        finalized: list[Decision] = []
        n_processed = 0
        for feature in self.pending:
            relevance = self.relevance.get(feature)
            is_irrelevant = relevance is not None and relevance <= selection.threshold
            if not is_irrelevant and feature not in evaluator.n_values:
                break
            if is_irrelevant or evaluator.n_values[feature]:
                selection, decision = self.rules.decide(
                    evaluator, selection, feature, relevance
                )
                should_record = (
                    self.records_irrelevant or decision.action != "irrelevant"
                )
                if should_record and not evaluator.guessed:
                    self.selection = selection
                    finalized.append(decision)
            if not evaluator.guessed:
                n_processed += 1
        self.pending = self.pending[n_processed:]
        self.decisions += finalized
        if finalized and self.on_progress:
            self.on_progress(finalized)


def complete_runs(
    table: DecisionTable, runs: Sequence[SelectionRun]
) -> list[Selection]:
    """Evaluate all pending features of several runs, sharing each pass over the table."""
    while active_runs := [run for run in runs if run.pending]:
        limit = table.features_per_load
        table.solve(
            [
                Search(run.upcoming(limit), run.advance, run.cohort)
                for run in active_runs
            ]
        )
    table.load(())
    return [run.selection for run in runs]


def select_per_cohort(
    table: DecisionTable, rules: SelectionRules = DEFAULT_RULES
) -> list[Selection]:
    """Run the selection over all of a table's features, once per cohort."""
    features = table.data.feature_ids
    return complete_runs(
        table,
        [SelectionRun(features, rules, cohort) for cohort in range(table.n_cohorts)],
    )


def select_single_cohort(
    table: DecisionTable, rules: SelectionRules = DEFAULT_RULES
) -> Selection:
    """Run the selection on a single-cohort table and leave the selected features loaded."""
    (selection,) = select_per_cohort(table, rules)
    table.load(selection.members)
    return selection


def complete_run_in_pages(
    table: DecisionTable, run: SelectionRun, scores_df: DataFrame
) -> None:
    """Complete a run over any number of features with known relevance, paginating by ascending id.

    The threshold has a known lower bound even if an entire page is selected, so features at or
    below that bound are never fetched.
    """
    last_id = run.decisions[-1].feature_id if run.decisions else None
    while True:
        min_threshold = run.selection.dependency / (
            len(run.selection.members) + PAGE_FEATURES
        )
        pending_df = (
            scores_df
            if last_id is None
            else scores_df.filter(f"feature_id > {last_id}")
        )
        candidates_df = pending_df.filter(f"relevance > {min_threshold!r}D").select(
            "feature_id", "relevance"
        )
        page = dict(candidates_df.orderBy("feature_id").take(PAGE_FEATURES))
        run.pending, run.relevance = list(page), page
        complete_runs(table, [run])
        if len(page) < PAGE_FEATURES:
            return
        last_id = max(page)
