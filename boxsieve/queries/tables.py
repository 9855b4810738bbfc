"""Schemas and loaders for the standard tables, stored as ``<name>.parquet`` in one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxsieve.frames import run_concurrently
from boxsieve.sources.assay import PROBE_SCHEMA, Samples, read_samples
from boxsieve.sources.long import CELL_SCHEMA, LongDataset, get_labelled_objects
from boxsieve.sources.subsets import Trial, read_subsets, read_trials
from boxsieve.sources.wide import WideDataset, from_arrays, from_columns

SCHEMAS = {
    "object_labels": "object_id bigint, label int",
    "feature_cells": CELL_SCHEMA,
    "feature_subsets": "subset_name string, feature_id bigint",
    "swap_trials": "trial_id bigint, subset_name string, candidate_id bigint, incumbent_id bigint",
    "folder_lines": "folder string, file_name string, line_no bigint, line string",
    "decision_matrix": """row_id bigint, site_id bigint, label string,
        f1 int, f2 double, f3 double, f4 double, f5 double, f6 int, f7 bigint, f8 double,
        f9 double, f10 float, f11 double, f12 double, f13 int, f14 float, f15 double, f16 double""",
    "object_vectors": "vector_id bigint, label int, features array<float>",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "sparse_lines": "line_id bigint, line string",
    "assay_samples": "sample_no bigint, diagnosis string",
    "assay_probes": PROBE_SCHEMA,
}

MATRIX_COLUMNS = [f"f{number}" for number in range(1, 17)]
#: Name of the active, manually selected subset in ``feature_subsets``.
CURRENT_SUBSET = "current"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def load_long_dataset(spark: SparkSession, data_dir: str) -> LongDataset:
    """Load the objects in ``object_labels`` with their values from ``feature_cells``."""
    objects_df = get_labelled_objects(read_table(spark, data_dir, "object_labels"))
    return LongDataset(objects_df, read_table(spark, data_dir, "feature_cells"))


def subsets(spark: SparkSession, data_dir: str) -> dict[str, frozenset[int]]:
    return read_subsets(read_table(spark, data_dir, "feature_subsets"))


def trials(spark: SparkSession, data_dir: str) -> list[Trial]:
    return read_trials(
        read_table(spark, data_dir, "swap_trials"), subsets(spark, data_dir)
    )


def load_dataset_and_subsets(
    spark: SparkSession, data_dir: str
) -> tuple[LongDataset, dict[str, frozenset[int]]]:
    """Load the long-format dataset and feature subsets, running their small metadata jobs concurrently."""
    dataset = load_long_dataset(spark, data_dir)
    feature_subsets, _ = run_concurrently(
        spark, lambda: subsets(spark, data_dir), dataset.inspected
    )
    return dataset, feature_subsets


def load_dataset_and_current_subset(
    spark: SparkSession, data_dir: str
) -> tuple[LongDataset, frozenset[int]]:
    dataset, feature_subsets = load_dataset_and_subsets(spark, data_dir)
    return dataset, feature_subsets.get(CURRENT_SUBSET, frozenset())


def load_dataset_and_trials(
    spark: SparkSession, data_dir: str
) -> tuple[LongDataset, list[Trial]]:
    dataset = load_long_dataset(spark, data_dir)
    swap_trials, _ = run_concurrently(
        spark, lambda: trials(spark, data_dir), dataset.inspected
    )
    return dataset, swap_trials


def to_matrix_dataset(matrix_df: DataFrame, *passthrough_cols: str) -> WideDataset:
    """Wrap a batch or streaming ``decision_matrix`` DataFrame as a dataset."""
    return from_columns(matrix_df, "row_id", "label", MATRIX_COLUMNS, passthrough_cols)


def load_matrix_dataset(
    spark: SparkSession, data_dir: str, *passthrough_cols: str
) -> WideDataset:
    return to_matrix_dataset(
        read_table(spark, data_dir, "decision_matrix"), *passthrough_cols
    )


def load_vector_dataset(spark: SparkSession, data_dir: str) -> WideDataset:
    vectors_df = read_table(spark, data_dir, "object_vectors")
    return from_arrays(vectors_df, "vector_id", "label", "features")


def assay(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Samples]:
    """Load ``assay_probes`` and the ``assay_samples`` that have a diagnosis."""
    samples = read_samples(read_table(spark, data_dir, "assay_samples"))
    return read_table(spark, data_dir, "assay_probes"), samples
