"""Queries that evaluate and apply the feature swaps proposed in ``swap_trials``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxsieve.operators.working import WorkingTable
from boxsieve.plans import trials
from boxsieve.queries import tables
from boxsieve.sources.subsets import Trial, read_trials
from boxsieve.storage import new_shared_folder


def redundant_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the features that each candidate makes redundant, using the seeded greedy search."""
    return trials.redundant_subset(*tables.load_dataset_and_trials(spark, data_dir))


def largest_redundant_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the largest set of features each candidate could replace, to validate the greedy search."""
    return trials.largest_redundant_subset(
        *tables.load_dataset_and_trials(spark, data_dir)
    )


def duel_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose between candidate and incumbent by the separability of their boundary regions."""
    return trials.duel_boundary(*tables.load_dataset_and_trials(spark, data_dir))


def duel_saturated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose between candidate and incumbent by their single-feature scores."""
    return trials.duel_saturated(*tables.load_dataset_and_trials(spark, data_dir))


def eliminate_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each candidate, discard it, swap it for several features, or run a pairwise comparison."""
    return trials.eliminate_redundancy(*tables.load_dataset_and_trials(spark, data_dir))


def append_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the current subset's working table, then append the candidates from its trials."""
    working_table, current_trials = _save_current(spark, data_dir)
    working_table.append({trial.candidate for trial in current_trials})
    return working_table.describe()


def drop_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the current subset's working table, then drop the incumbents named in its trials."""
    working_table, current_trials = _save_current(spark, data_dir)
    working_table.drop({trial.incumbent for trial in current_trials})
    return working_table.describe()


def _save_current(
    spark: SparkSession, data_dir: str
) -> tuple[WorkingTable, list[Trial]]:
    dataset, subset = tables.load_dataset_and_current_subset(spark, data_dir)
    working_table = WorkingTable(dataset, new_shared_folder(spark, "working"))
    working_table.append(subset)
    trials_df = tables.read_table(spark, data_dir, "swap_trials")
    current_trials_df = trials_df.filter(f"subset_name = '{tables.CURRENT_SUBSET}'")
    return working_table, read_trials(
        current_trials_df, {tables.CURRENT_SUBSET: subset}
    )
