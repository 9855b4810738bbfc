"""Online feature selection on each standard dataset, and the tables derived from its results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxsieve.frames import create_local_df
from boxsieve.operators.working import get_loaded_features
from boxsieve.plans import assay, incremental, jobs, selector, sites, studies
from boxsieve.queries import tables
from boxsieve.sources.dataset import unpivot
from boxsieve.sources.wide import with_differences
from boxsieve.storage import new_shared_folder


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features from the long-format dataset in a single pass, in ascending id order."""
    return _select_from_cells(spark, data_dir).selected


def decision_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each feature of the long-format dataset was kept, dropped or swapped in."""
    return _select_from_cells(spark, data_dir).trace


def selected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run selection on the long-format dataset and read the saved ids as a downstream job would."""
    output_dir = new_shared_folder(spark, "selection")
    selector.select_features(tables.load_long_dataset(spark, data_dir), output_dir)
    return selector.read_selected_features(spark, output_dir)


def selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input, exclusion and decision counts for a selection on the long-format dataset."""
    dataset = tables.load_long_dataset(spark, data_dir)
    output_dir = new_shared_folder(spark, "selection")
    return jobs.select_with_report(dataset, output_dir).drop("elapsed_seconds")


def _select_from_cells(spark: SparkSession, data_dir: str) -> selector.SelectionResult:
    dataset = tables.load_long_dataset(spark, data_dir)
    return selector.select_features(dataset, new_shared_folder(spark, "selection"))


def update_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a saved selection incrementally, day by day, as features finish arriving."""
    dataset = tables.load_long_dataset(spark, data_dir)
    return incremental.update_by_day(
        dataset, new_shared_folder(spark, "daily-selection")
    )


def select_from_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select feature columns from ``decision_matrix``, processing them from left to right."""
    matrix_df = tables.read_table(spark, data_dir, "decision_matrix")
    output_dir = new_shared_folder(spark, "selection")
    return jobs.select_from_matrix(
        matrix_df, "label", tables.MATRIX_COLUMNS, output_dir
    ).selected


def select_from_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select dimensions from ``object_vectors``, whose class count requires multi-word bitmasks."""
    vectors_df = tables.read_table(spark, data_dir, "object_vectors")
    output_dir = new_shared_folder(spark, "selection")
    return jobs.select_from_vectors(
        vectors_df, "label", "features", output_dir
    ).selected


def select_embedding_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the dimensions of ``embeddings`` that separate the labels."""
    embeddings_df = tables.read_table(spark, data_dir, "embeddings")
    return jobs.select_from_vectors(embeddings_df, "label", "embedding").selected


def select_from_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select feature indices from ``sparse_lines``, treating omitted entries as zero."""
    lines_df = tables.read_table(spark, data_dir, "sparse_lines")
    return jobs.select_from_sparse(
        lines_df, new_shared_folder(spark, "selection")
    ).selected


def select_from_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small subset of the assay's probes."""
    probes_df, samples = tables.assay(spark, data_dir)
    return assay.select_from_probes(
        probes_df, samples, new_shared_folder(spark, "selection")
    )


def probe_decision_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each of the assay's probes was kept, dropped or swapped in."""
    return assay.audit_probes(
        *tables.assay(spark, data_dir), new_shared_folder(spark, "probe-audit")
    )


def select_generated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run selection on the matrix columns, followed by features derived from their differences."""
    dataset = with_differences(tables.load_matrix_dataset(spark, data_dir))
    selection = selector.select_features(dataset).selection
    rows = (
        (feature_id, dataset.expressions[feature_id], relevance, selection.dependency)
        for feature_id, relevance in sorted(selection.relevance.items())
    )
    schema = "feature_id bigint, expression string, relevance double, dependency double"
    return create_local_df(spark, rows, schema)


def select_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select matrix columns for each site separately."""
    return sites.select_per_site(
        tables.load_matrix_dataset(spark, data_dir, "site_id"), "site_id"
    )


def select_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, for each label, the matrix columns that distinguish it from all other labels."""
    return studies.select_one_vs_rest(tables.load_matrix_dataset(spark, data_dir))


def select_on_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select on a 10% stratified sample of the long-format dataset and evaluate on the full data."""
    return studies.select_on_sample(
        tables.load_long_dataset(spark, data_dir).inspected()
    )


def write_reduced_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matrix with only its selected columns and return the written values in long format."""
    dataset = tables.load_matrix_dataset(spark, data_dir)
    reduced_df = jobs.write_reduced_dataset(
        dataset, new_shared_folder(spark, "reduced"), "row_id"
    )
    return unpivot(reduced_df, get_loaded_features(reduced_df)).select(
        "row_id", "feature_id", "value", "label"
    )
