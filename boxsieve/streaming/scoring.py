"""Streaming inference: classify new objects with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boxsieve.plans.classify import CenterModel
from boxsieve.sources.wide import WideDataset
from boxsieve.streaming.sinks import start_append_sink, read_appended_rows


def start_class_assignment(
    dataset: WideDataset, model_folder: str, folder: str, drain: bool = False
) -> StreamingQuery:
    """Predict the class of each unlabelled row once, using the model saved in ``model_folder``.

    ``dataset`` must wrap a streaming DataFrame and use the same feature ids as the training data.
    """
    model = CenterModel.load(dataset.spark, model_folder)
    unlabelled = dataset.with_rows(dataset.frame.filter("label IS NULL"))
    return start_append_sink(model.score(unlabelled).drop("label"), folder, drain)


def read_assigned_classes(
    spark: SparkSession,
    folder: str,
    id_type: str = "bigint",
    label_type: str = "string",
) -> DataFrame:
    """Read the stored predictions: object_id, n_fit, predicted."""
    schema = f"object_id {id_type}, n_fit bigint, predicted {label_type}"
    return read_appended_rows(spark, folder, schema)
