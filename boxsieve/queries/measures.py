"""Statistics, masks and scores for individual features and the configured feature subsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxsieve.operators import (
    dependency,
    distances,
    information,
    interactions,
    masks,
    probes,
    sampling,
    sparse,
    statistics,
)
from boxsieve.queries import tables
from boxsieve.sources.sparse import SparseDataset, parse_sparse_lines
from boxsieve.storage import materialize


def class_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each class of the long-format dataset an index, which is its bit position in a mask."""
    return statistics.class_index(tables.load_long_dataset(spark, data_dir))


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the objects, features, classes and values that remain after cleaning."""
    return statistics.dataset_shape(tables.load_long_dataset(spark, data_dir))


def class_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value range of each feature per class."""
    return statistics.class_intervals(tables.load_long_dataset(spark, data_dir).cells())


def class_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each feature per class."""
    return statistics.class_centers(tables.load_long_dataset(spark, data_dir).cells())


def hypercuboid_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each value, a text mask of the classes whose interval contains it."""
    dataset = tables.load_long_dataset(spark, data_dir).inspected()
    return masks.with_mask_text(dataset, masks.hypercuboid_masks(dataset)).drop(
        "value", "label"
    )


def subset_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a text mask of each object's possible classes under the current subset."""
    dataset, subset = tables.load_dataset_and_current_subset(spark, data_dir)
    return masks.with_mask_text(dataset, masks.subset_masks(dataset, subset)).select(
        "object_id", "mask"
    )


def positive_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects that the current subset assigns to exactly one class."""
    return masks.positive_region(
        *tables.load_dataset_and_current_subset(spark, data_dir)
    )


def boundary_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects that are ambiguous under the current subset, with their possible classes."""
    dataset, subset = tables.load_dataset_and_current_subset(spark, data_dir)
    return masks.with_mask_text(dataset, masks.boundary_region(dataset, subset))


def feature_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feature by the fraction of objects that it alone assigns to exactly one class."""
    return dependency.feature_relevance(
        tables.load_long_dataset(spark, data_dir).inspected()
    )


def subset_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each subset by the fraction of objects that it assigns to exactly one class."""
    return dependency.subset_dependency(
        *tables.load_dataset_and_subsets(spark, data_dir)
    )


def candidate_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subset's dependency gain from adding each non-member feature."""
    return dependency.candidate_gain(*tables.load_dataset_and_subsets(spark, data_dir))


def feature_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subset's dependency loss from removing each of its features."""
    return dependency.feature_significance(
        *tables.load_dataset_and_subsets(spark, data_dir)
    )


def relevance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-member features that would pass each subset's relevance filter."""
    return dependency.relevance_filter(
        *tables.load_dataset_and_subsets(spark, data_dir)
    )


def class_approximations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the objects in each class's lower and upper approximations for each subset."""
    return dependency.class_approximations(
        *tables.load_dataset_and_subsets(spark, data_dir)
    )


def center_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each object's squared distance to each class center on the current subset."""
    return distances.center_distances(
        *tables.load_dataset_and_current_subset(spark, data_dir)
    ).drop("label")


def class_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each object's degree of membership in its own class on the current subset."""
    return distances.class_membership(
        *tables.load_dataset_and_current_subset(spark, data_dir)
    )


def boundary_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well each subset separates the objects in its boundary region."""
    return information.boundary_information(
        *tables.load_dataset_and_subsets(spark, data_dir)
    )


def feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by relevance plus boundary information."""
    return information.feature_ranking(tables.load_long_dataset(spark, data_dir))


def pair_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all feature pairs, including features that would fail the relevance filter individually."""
    return interactions.pair_dependency(tables.load_long_dataset(spark, data_dir))


def dependency_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative dependency as each dimension of ``object_vectors`` is added."""
    return interactions.dependency_curve(tables.load_vector_dataset(spark, data_dir))


def sparse_feature_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature index in ``sparse_lines``, accounting for implicit zeros."""
    parsed_df = parse_sparse_lines(tables.read_table(spark, data_dir, "sparse_lines"))
    return sparse.sparse_feature_relevance(SparseDataset(materialize(parsed_df)))


def top_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assay's 100 most relevant probes."""
    return probes.top_probes(*tables.assay(spark, data_dir), k=100)


def probe_permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a permutation test on each probe's relevance by shuffling the diagnoses."""
    return probes.permutation_test(*tables.assay(spark, data_dir))


def equivalent_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the assay's probes that yield the same possible classes for every sample."""
    return probes.equivalent_probes(*tables.assay(spark, data_dir))


def approx_feature_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's relevance from a sample of the objects."""
    return sampling.estimate_relevance(
        tables.load_long_dataset(spark, data_dir).inspected()
    )


def approx_boundary_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each subset's dependency and boundary information from a sample of the objects."""
    return sampling.estimate_information(
        *tables.load_dataset_and_subsets(spark, data_dir)
    )
