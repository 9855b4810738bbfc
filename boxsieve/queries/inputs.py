"""Jobs that validate, profile, convert and store the input data for feature selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxsieve.operators import outliers, statistics, validation
from boxsieve.plans.store import load_by_day
from boxsieve.queries import tables
from boxsieve.sources import folders, sparse
from boxsieve.storage import new_shared_folder


def audit_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid lines of each file in ``folder_lines`` by cause, and quarantine them."""
    lines_df = tables.read_table(spark, data_dir, "folder_lines")
    return folders.audit_lines(lines_df, new_shared_folder(spark, "audit"))


def validate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids whose label is missing, conflicting or inconsistent with ``feature_cells``."""
    labels_df = tables.read_table(spark, data_dir, "object_labels")
    cells_df = tables.read_table(spark, data_dir, "feature_cells")
    return validation.validate_labels(
        labels_df, cells_df, new_shared_folder(spark, "label-findings")
    )


def validate_feature_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every row of ``feature_cells``, and quarantine the rejected ones."""
    data = tables.load_long_dataset(spark, data_dir)
    return validation.validate_feature_cells(
        data, new_shared_folder(spark, "cell-findings")
    )


def load_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ``feature_cells`` into a store in daily batches, and return its validated values."""
    data = tables.load_long_dataset(spark, data_dir)
    return load_by_day(
        data.rows, data.objects, new_shared_folder(spark, "store")
    ).values()


def features_from_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot ``decision_matrix`` to long format, with features numbered by column."""
    return tables.load_matrix_dataset(spark, data_dir).cells()


def read_sparse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``sparse_lines`` into one row per explicit entry, storing labels and rejected lines."""
    lines_df = tables.read_table(spark, data_dir, "sparse_lines")
    return sparse.read_sparse_lines(
        lines_df, new_shared_folder(spark, "sparse")
    ).entries()


def export_feature_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``decision_matrix`` as folders of text files, and summarize the written files."""
    output_dir = new_shared_folder(spark, "export")
    folders.export_feature_folders(
        tables.load_matrix_dataset(spark, data_dir), output_dir
    )
    return folders.export_summary(spark, output_dir)


def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw ``feature_cells`` to detect constant or incomplete features."""
    return statistics.feature_profile(
        tables.read_table(spark, data_dir, "feature_cells")
    )


def approx_trimmed_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the matrix's class ranges with ranges trimmed by 1% at each tail."""
    return statistics.trimmed_intervals(
        tables.load_matrix_dataset(spark, data_dir).cells()
    )


def range_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the matrix rows that determine the minimum and maximum of each class range."""
    outliers_df = outliers.range_outliers(tables.load_matrix_dataset(spark, data_dir))
    return outliers_df.withColumnRenamed("object_id", "row_id")
