"""Sensitivity of feature selection to arrival order, parameters and the input sample.

The runs in a study share scans, so the whole study costs about as many scans as a single run.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxsieve.frames import create_local_df
from boxsieve.functions.values import format_id_list
from boxsieve.operators.sampling import stratified_sample
from boxsieve.operators.table import COHORTS_PER_TABLE, DecisionTable
from boxsieve.plans.rules import SelectionRules, digest
from boxsieve.plans.runs import (
    SelectionRun,
    complete_runs,
    select_single_cohort,
    select_per_cohort,
)
from boxsieve.sources.dataset import Dataset
from boxsieve.sources.long import LongDataset
from boxsieve.storage import ScratchDir

_RESULT_COLUMNS = "selected string, n_selected bigint, dependency double"


def _summarise_run(run: SelectionRun) -> tuple:
    return (
        format_id_list(run.selection.members),
        len(run.selection.members),
        run.selection.dependency,
    )


def fold_sql(n_folds: int) -> str:
    """Return the SQL expression for an object's zero-based fold. Requires integer ids."""
    return f"int(pmod(object_id, {n_folds}))"


def exclude_fold(fold: int, n_folds: int) -> Column:
    """Return a cohort column that is null for objects in ``fold`` and the label otherwise."""
    return F.expr(f"if({fold_sql(n_folds)} = {fold}, NULL, label)")


def arrival_order_study(data: Dataset) -> DataFrame:
    """Run selection with features in forward, reverse, ascending relevance and shuffled order.

    Returns arrival_order, selected, n_selected, dependency, and n_passed (the relevance filter).
    """
    with DecisionTable(data) as table:
        relevance = {}
        for features in table.features_with_values():
            counts = table.positives(*({feature} for feature in features))
            relevance.update(zip(features, map(table.share, counts)))
        forward = sorted(relevance)
        orders = {
            "forward": forward,
            "reverse": forward[::-1],
            "weakest_first": sorted(forward, key=relevance.get),
            "shuffled": sorted(forward, key=digest),
        }
        runs = [SelectionRun(order, relevance=relevance) for order in orders.values()]
        complete_runs(table, runs)
    rows = (
        (
            name,
            *_summarise_run(run),
            sum(decision.action != "irrelevant" for decision in run.decisions),
        )
        for name, run in zip(orders, runs)
    )
    schema = f"arrival_order string, {_RESULT_COLUMNS}, n_passed bigint"
    return create_local_df(data.spark, rows, schema)


def restart_seed_study(
    data: Dataset,
    restarts: Sequence[int] = (1, 3, 10),
    seeds: Sequence[int] = (1, 2, 42),
) -> DataFrame:
    """Run selection with every combination of ``restarts`` and ``seeds``.

    Returns restarts, seed, selected, n_selected, dependency, and n_evicted (features that were
    accepted and later removed).
    """
    runs = [
        SelectionRun(data.feature_ids, SelectionRules(*params))
        for params in product(restarts, seeds)
    ]
    with DecisionTable(data) as table:
        complete_runs(table, runs)
    rows = (
        (
            run.rules.restarts,
            run.rules.seed,
            *_summarise_run(run),
            sum(decision.kept for decision in run.decisions)
            - len(run.selection.members),
        )
        for run in runs
    )
    schema = f"restarts int, seed int, {_RESULT_COLUMNS}, n_evicted bigint"
    return create_local_df(data.spark, rows, schema)


def selection_stability(data: Dataset, n_folds: int = 5) -> DataFrame:
    """Run selection once with each fold held out, and once on the full dataset.

    Returns feature_id, n_folds (the number of per-fold runs that select it) and in_full.
    """
    cohorts = [
        F.col("label"),
        *(exclude_fold(fold, n_folds) for fold in range(n_folds)),
    ]
    with DecisionTable(data, cohorts) as table:
        full_selection, *fold_selections = select_per_cohort(table)
    counts = Counter(
        feature for selection in fold_selections for feature in selection.members
    )
    rows = (
        (f, counts[f], f in full_selection.members)
        for f in sorted(full_selection.members.union(counts))
    )
    return create_local_df(
        data.spark, rows, "feature_id bigint, n_folds int, in_full boolean"
    )


def select_one_vs_rest(data: Dataset) -> DataFrame:
    """Select, for each class, the features that separate it from all other classes combined.

    Returns label, n_objects (of that class), selected and dependency.
    """
    labels = data.classes.labels
    selections = []
    for start in range(0, len(labels), COHORTS_PER_TABLE):
        cohorts = [
            F.col("label") == label
            for label in labels[start : start + COHORTS_PER_TABLE]
        ]
        with DecisionTable(data, cohorts) as table:
            selections += select_per_cohort(table)
    rows = (
        (label, size, format_id_list(selection.members), selection.dependency)
        for label, size, selection in zip(labels, data.classes.sizes, selections)
    )
    result_schema = "n_objects bigint, selected string, dependency double"
    return create_local_df(
        data.spark, rows, f"label {data.classes.label_type}, {result_schema}"
    )


def select_on_sample(data: LongDataset, one_in: int = 10) -> DataFrame:
    """Select features on a deterministic stratified sample, then evaluate them on all objects.

    Returns one row: n_sampled, selected, sample_dependency and full_dependency. The sample's
    ranges are narrower, so sample_dependency is usually higher than full_dependency.
    """
    with ScratchDir(data.spark) as scratch:
        sample_df = scratch.write(stratified_sample(data, one_in))
        with DecisionTable(data.of_objects(sample_df)) as table:
            selection = select_single_cohort(table)
            n_sampled = table.cohorts[0].n_objects
    full_dependency = 0.0
    if selection.members:
        with DecisionTable(data) as table:
            full_dependency = table.share(*table.positives(selection.members))
    return create_local_df(
        data.spark,
        [
            (
                n_sampled,
                format_id_list(selection.members),
                selection.dependency,
                full_dependency,
            )
        ],
        "n_sampled bigint, selected string, sample_dependency double, full_dependency double",
    )
