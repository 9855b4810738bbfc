"""Offline searches over the full feature set, used as baselines for the online selection."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from boxsieve.frames import create_local_df
from boxsieve.functions.values import format_id_list
from boxsieve.operators.dependency import Subsets
from boxsieve.operators.rehearsal import Search
from boxsieve.operators.table import DecisionTable
from boxsieve.plans.rules import Measures, prune_features
from boxsieve.plans.runs import select_single_cohort
from boxsieve.sources.dataset import Dataset


def prune_subsets(data: Dataset, subsets: Subsets) -> DataFrame:
    """Remove redundant features from each subset, trying the least relevant first.

    On relevance ties, the larger id is tried first. Returns subset_name, selected, n_removed and
    dependency.
    """

    def prune(members: frozenset[int], measures: Measures) -> tuple:
        ids_desc = sorted(members, reverse=True)
        positive_counts = dict(
            zip(ids_desc, measures.positives(*({f} for f in ids_desc)))
        )
        retained = prune_features(
            measures, members, sorted(ids_desc, key=positive_counts.get)
        )
        (n_positive,) = measures.positives(members)
        return (
            format_id_list(retained),
            len(members - retained),
            n_positive / max(measures.n_objects, 1),
        )

    with DecisionTable(data) as table:
        results = table.solve(
            [Search(subset, partial(prune, subset)) for subset in subsets.values()]
        )
    return create_local_df(
        data.spark,
        ((name, *result) for name, result in zip(subsets, results)),
        "subset_name string, selected string, n_removed bigint, dependency double",
    )


def greedy_forward_selection(data: Dataset) -> DataFrame:
    """Repeatedly add the feature with the highest gain until none improves the dependency.

    Ties go to the smallest id. Returns feature_id, step, and n_positive and dependency after that
    step.
    """
    selected: dict[int, int] = {}
    with DecisionTable(data) as table:
        while candidates := [
            feature for feature in data.feature_ids if feature not in selected
        ]:
            *counts, baseline = table.positives(
                *({*selected, f} for f in candidates), set(selected)
            )
            if max(counts) <= baseline:
                break
            selected[candidates[counts.index(max(counts))]] = max(counts)
        rows = [
            (feature, step, n_positive, table.share(n_positive))
            for step, (feature, n_positive) in enumerate(selected.items(), start=1)
        ]
    schema = "feature_id bigint, step int, n_positive bigint, dependency double"
    return create_local_df(data.spark, rows, schema)


def core_features(data: Dataset) -> DataFrame:
    """Identify the core features, whose removal from the full set lowers the dependency.

    Returns feature_id, n_lost, significance, is_core and is_selected. The last says whether the
    online selection keeps the feature, which is not guaranteed even for core features.
    """
    all_features = frozenset(data.feature_ids)
    with DecisionTable(data) as table:
        baseline, *counts_without = table.positives(
            all_features, *(all_features - {f} for f in data.feature_ids)
        )
        selected = select_single_cohort(table).members
        losses = zip(data.feature_ids, (baseline - count for count in counts_without))
        rows = [
            (f, n_lost, table.share(n_lost), n_lost > 0, f in selected)
            for f, n_lost in losses
        ]
    schema = "feature_id bigint, n_lost bigint, significance double"
    return create_local_df(
        data.spark, rows, f"{schema}, is_core boolean, is_selected boolean"
    )
