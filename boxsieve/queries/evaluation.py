"""Jobs that evaluate the quality and stability of a feature selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxsieve.operators import class_rules as rules
from boxsieve.operators import interactions
from boxsieve.operators.correlations import rank_correlations
from boxsieve.operators.drift import site_drift
from boxsieve.operators.neighbors import nearest_neighbors
from boxsieve.operators.table import DecisionTable
from boxsieve.plans import classify, offline, studies
from boxsieve.plans.runs import select_single_cohort
from boxsieve.plans.selector import select_features
from boxsieve.queries import tables
from boxsieve.storage import new_shared_folder


def core_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the matrix's core (indispensable) features, and whether online selection keeps them."""
    return offline.core_features(tables.load_matrix_dataset(spark, data_dir))


def prune_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune each listed subset until no feature can be removed without reducing dependency."""
    return offline.prune_subsets(*tables.load_dataset_and_subsets(spark, data_dir))


def greedy_forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run offline greedy forward selection on the long-format dataset, highest gain first."""
    return offline.greedy_forward_selection(tables.load_long_dataset(spark, data_dir))


def arrival_order_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run selection on the long-format dataset with four feature arrival orders."""
    return studies.arrival_order_study(tables.load_long_dataset(spark, data_dir))


def restart_seed_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run selection on the long-format dataset with nine redundancy search configurations."""
    return studies.restart_seed_study(tables.load_long_dataset(spark, data_dir))


def selection_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each vector dimension is selected when each of five folds is held out."""
    return studies.selection_stability(tables.load_vector_dataset(spark, data_dir))


def class_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which classes the selected vector dimensions fail to separate."""
    with DecisionTable(tables.load_vector_dataset(spark, data_dir)) as table:
        return interactions.class_confusion(table, select_single_cohort(table).members)


def class_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one value-range rule per class from the selected vector dimensions."""
    with DecisionTable(tables.load_vector_dataset(spark, data_dir)) as table:
        return rules.class_rules(table, select_single_cohort(table).members)


def selection_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank correlations between each long-format feature and the selected features."""
    data = tables.load_long_dataset(spark, data_dir)
    return rank_correlations(data, select_features(data).selection.members)


def nearest_center_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a nearest-center classifier on selected versus all matrix columns."""
    return classify.nearest_center_validation(
        tables.load_matrix_dataset(spark, data_dir)
    )


def classifier_on_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features and train on 80% of the matrix, then score the rest with the saved model."""
    data = tables.load_matrix_dataset(spark, data_dir)
    predictions_df = classify.classify_held_out(data, new_shared_folder(spark, "model"))
    return predictions_df.withColumnRenamed("object_id", "row_id")


def site_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites with rows outside the other sites' class ranges on the selected columns."""
    data = tables.load_matrix_dataset(spark, data_dir, "site_id")
    return site_drift(data, "site_id", select_features(data).selection.members)


def neighbor_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each row's nearest neighbor on the selected columns, to check if the labels match."""
    data = tables.load_matrix_dataset(spark, data_dir)
    neighbors_df = nearest_neighbors(data, select_features(data).selection.members)
    return neighbors_df.withColumnRenamed("object_id", "row_id")
