"""What-if reports that apply individual selection steps to proposed feature swaps.

All trials in a report are evaluated in shared scans of the data.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame

from boxsieve.frames import create_local_df
from boxsieve.functions.values import format_id_list
from boxsieve.operators.rehearsal import Search
from boxsieve.operators.table import DecisionTable
from boxsieve.plans.rules import (
    DEFAULT_RULES,
    Measures,
    SelectionRules,
    find_dispensable_features,
)
from boxsieve.sources.dataset import Dataset
from boxsieve.sources.subsets import Trial

_SWAP_COLUMNS = "candidate_score double, incumbent_score double, kept_id bigint"


def redundant_subset(
    data: Dataset, trials: Sequence[Trial], rules: SelectionRules = DEFAULT_RULES
) -> DataFrame:
    """Find features that each candidate makes redundant: trial_id, redundant, n_redundant."""

    def evaluate(trial: Trial, measures: Measures) -> tuple:
        redundant = rules.redundant_subset(measures, trial.members, trial.candidate)
        return format_id_list(redundant), len(redundant)

    return _evaluate_trials(
        data,
        trials,
        _members_with_candidate,
        evaluate,
        "redundant string, n_redundant bigint",
    )


def duel_boundary(
    data: Dataset, trials: Sequence[Trial], rules: SelectionRules = DEFAULT_RULES
) -> DataFrame:
    """Score candidate and incumbent, each by the information of the feature set without the other.

    Returns trial_id, candidate_score, incumbent_score and kept_id.
    """

    def evaluate(trial: Trial, measures: Measures) -> tuple:
        return rules.duel_boundary(
            measures, trial.members, trial.candidate, trial.incumbent
        )

    return _evaluate_trials(
        data,
        trials,
        lambda t: _members_with_candidate(t) | {t.incumbent},
        evaluate,
        _SWAP_COLUMNS,
    )


def duel_saturated(
    data: Dataset, trials: Sequence[Trial], rules: SelectionRules = DEFAULT_RULES
) -> DataFrame:
    """Score candidate and incumbent individually, by relevance plus information.

    Returns trial_id, candidate_score, incumbent_score and kept_id.
    """

    def evaluate(trial: Trial, measures: Measures) -> tuple:
        return rules.duel_saturated(measures, trial.candidate, trial.incumbent)

    return _evaluate_trials(
        data, trials, lambda t: {t.candidate, t.incumbent}, evaluate, _SWAP_COLUMNS
    )


def eliminate_redundancy(
    data: Dataset, trials: Sequence[Trial], rules: SelectionRules = DEFAULT_RULES
) -> DataFrame:
    """Run redundancy elimination for each candidate as if it had passed the relevance filter.

    Returns trial_id, action, selected and dependency.
    """

    def evaluate(trial: Trial, measures: Measures) -> tuple:
        action, members, dependency = rules.settle(
            measures, trial.members, trial.candidate
        )
        return action, format_id_list(members), dependency

    result_schema = "action string, selected string, dependency double"
    return _evaluate_trials(
        data, trials, _members_with_candidate, evaluate, result_schema
    )


def largest_redundant_subset(
    data: Dataset, trials: Sequence[Trial], rules: SelectionRules = DEFAULT_RULES
) -> DataFrame:
    """Find a maximum subset that each candidate can replace, and the greedy size for comparison.

    Returns trial_id, n_largest, redundant and n_greedy.
    """

    def evaluate(trial: Trial, measures: Measures) -> tuple:
        greedy = rules.redundant_subset(measures, trial.members, trial.candidate)
        largest = _find_largest_redundant(
            measures, _members_with_candidate(trial), trial.candidate, greedy
        )
        return len(largest), format_id_list(largest), len(greedy)

    result_schema = "n_largest bigint, redundant string, n_greedy bigint"
    return _evaluate_trials(
        data, trials, _members_with_candidate, evaluate, result_schema
    )


def _find_largest_redundant(
    measures: Measures,
    all_features: frozenset[int],
    candidate: int,
    best_known: frozenset[int],
) -> frozenset[int]:
    """Find a maximum redundant subset exactly, without enumerating every subset.

    Each failed attempt is shrunk to a minimal conflict set of features that cannot all be removed.
    The next attempt retains only a minimum hitting set of the conflict sets found so far.
    """
    dispensable = frozenset(
        find_dispensable_features(
            measures, all_features, sorted(all_features - {candidate})
        )
    )

    def is_removable(features: frozenset[int]) -> bool:
        n_before, n_after = measures.positives(all_features, all_features - features)
        return n_before == n_after

    conflict_sets: list[frozenset[int]] = []
    while True:
        hitting_sets = (_find_hitting_set(conflict_sets, size) for size in count())
        to_remove = dispensable - next(
            hitting_set for hitting_set in hitting_sets if hitting_set is not None
        )
        if len(to_remove) <= len(best_known):
            return best_known
        if is_removable(to_remove):
            return to_remove
        for feature in sorted(to_remove):
            if not is_removable(to_remove - {feature}):
                to_remove -= {feature}
        conflict_sets.append(to_remove)


def _find_hitting_set(
    groups: Sequence[frozenset[int]], max_size: int
) -> frozenset[int] | None:
    """Return a set of at most ``max_size`` features that intersects every group, or None."""
    if not groups:
        return frozenset()
    for feature in sorted(min(groups, key=len)) if max_size else ():
        rest = _find_hitting_set(
            [group for group in groups if feature not in group], max_size - 1
        )
        if rest is not None:
            return rest | {feature}
    return None


def _members_with_candidate(trial: Trial) -> frozenset[int]:
    return trial.members | {trial.candidate}


def _evaluate_trials(
    data: Dataset,
    trials: Sequence[Trial],
    get_features: Callable[[Trial], Collection[int]],
    evaluate: Callable[[Trial, Measures], tuple],
    result_schema: str,
) -> DataFrame:
    with DecisionTable(data) as table:
        results = table.solve(
            [Search(get_features(t), partial(evaluate, t)) for t in trials]
        )
    rows = ((trial.trial_id, *result) for trial, result in zip(trials, results))
    return create_local_df(data.spark, rows, f"trial_id bigint, {result_schema}")
