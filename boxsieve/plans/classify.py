"""A nearest-center classifier on the selected features, with holdout and cross-validation."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from boxsieve.frames import arrow_bounded
from boxsieve.functions.blocks import ClassRanges, as_values, compute_squared_distances
from boxsieve.functions.values import value_column
from boxsieve.operators.table import Cohort, DecisionTable
from boxsieve.plans.rules import Selection
from boxsieve.plans.runs import select_single_cohort, select_per_cohort
from boxsieve.plans.selector import selected_features
from boxsieve.plans.studies import fold_sql, exclude_fold
from boxsieve.sources.dataset import OBJECT_KEY
from boxsieve.sources.wide import WideDataset
from boxsieve.storage import CommitLog


@dataclass(frozen=True)
class CenterModel:
    """Predicts the class with the nearest center, breaking ties by the lowest label.

    The distance is the sum of squared differences, each divided by its feature's scale. Missing
    values, missing centers and features with scale 0 are skipped.
    """

    features: list[int]
    scales: list[float]
    #: Whether classes whose ranges contain the object take precedence over all others.
    prefer_fitting: bool
    #: One row per class, sorted by label: label, and the per-feature arrays lo, hi and center.
    classes: pa.Table

    @classmethod
    def of(
        cls,
        cohort: Cohort,
        features: Collection[int],
        *,
        standardise: bool,
        prefer_fitting: bool,
    ) -> CenterModel:
        """Build the model from cohort statistics already computed by a decision table."""
        features = sorted(features)
        shape = len(features), 3, len(cohort.labels)
        range_stats = np.reshape([cohort.ranges[f] for f in features], shape).transpose(
            1, 2, 0
        )
        arrays = (
            pa.array(stat.tolist(), pa.list_(pa.float64())) for stat in range_stats
        )
        classes = pa.table([cohort.labels, *arrays], ["label", "lo", "hi", "center"])
        scales = [cohort.variance[f] if standardise else 1.0 for f in features]
        return cls(features, scales, prefer_fitting, classes)

    def save(self, spark: SparkSession, path: str, selection: Selection) -> None:
        """Commit the model to ``path``, together with the selection it was built on."""
        CommitLog(spark, path).commit(
            {
                "classes": spark.createDataFrame(self.classes).coalesce(1),
                "selected": selected_features(spark, selection),
            },
            features=self.features,
            scales=self.scales,
            prefer_fitting=self.prefer_fitting,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CenterModel:
        commit_log = CommitLog(spark, path)
        classes = arrow_bounded(commit_log.table("classes"), "classes").sort_by("label")
        metadata = commit_log.last()
        return cls(
            metadata["features"],
            metadata["scales"],
            metadata["prefer_fitting"],
            classes,
        )

    def score(self, data: WideDataset) -> DataFrame:
        """Classify every row of a table or a stream: object_id, label, n_fit, predicted.

        ``n_fit`` counts the classes whose ranges hold all the values that the row has.
        """
        input_df = data.all_rows(self.features)
        schema = StructType([input_df.schema[name] for name in OBJECT_KEY]).add(
            "n_fit", "long"
        )
        schema.add("predicted", from_arrow_type(self.classes["label"].type))

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {key: batch[key] for key in OBJECT_KEY} | self.predict(batch)
                )

        return input_df.mapInArrow(predict_batches, schema)

    def predict(self, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        """Return the n_fit and predicted columns for one record batch."""
        labels = self.classes["label"].combine_chunks()
        lo, hi, center = (
            np.reshape(
                self.classes[name].to_pylist(), (len(labels), len(self.features), 1)
            )
            for name in ("lo", "hi", "center")
        )
        distances = np.zeros((len(labels), len(batch)))
        in_range = np.ones(distances.shape, bool)
        for i, (feature, scale) in enumerate(zip(self.features, self.scales)):
            values = as_values(batch[value_column(feature)])
            ranges = ClassRanges(lo[:, i], hi[:, i], center[:, i])
            in_range &= (ranges.lo <= values) & (values <= ranges.hi) | np.isnan(values)
            if scale > 0:
                distances += compute_squared_distances(values, ranges) / scale
        n_fit = in_range.sum(axis=0)
        if self.prefer_fitting:
            distances = np.where(
                in_range | (n_fit == 0), np.nan_to_num(distances), np.inf
            )
        nearest = (
            distances.argmin(axis=0)
            if len(labels)
            else pa.nulls(len(batch), pa.int64())
        )
        return {"n_fit": pa.array(n_fit), "predicted": labels.take(nearest)}


def train_classifier(
    data: WideDataset,
    model_path: str,
    *,
    standardise: bool = True,
    prefer_fitting: bool = True,
) -> None:
    """Select features from ``data``, fit a model on them, and save both to ``model_path``."""
    with DecisionTable(data) as table:
        selection = select_single_cohort(table)
        (cohort,) = table.cohorts
    model = CenterModel.of(
        cohort,
        selection.members,
        standardise=standardise,
        prefer_fitting=prefer_fitting,
    )
    model.save(data.spark, model_path, selection)


def classify_held_out(
    data: WideDataset, model_path: str, n_folds: int = 5
) -> DataFrame:
    """Train on all folds but the first, save the model, and use it to predict the first fold.

    Returns object_id, label, n_features and predicted.
    """
    holdout_sql = f"{fold_sql(n_folds)} = 0"
    train_classifier(data.with_rows(data.frame.where(f"NOT {holdout_sql}")), model_path)
    model = CenterModel.load(data.spark, model_path)
    test_data = data.with_rows(data.frame.where(f"{holdout_sql} AND label IS NOT NULL"))
    n_features_sql = f"{len(model.features)}L AS n_features"
    return model.score(test_data).selectExpr(*OBJECT_KEY, n_features_sql, "predicted")


def nearest_center_validation(data: WideDataset, n_folds: int = 5) -> DataFrame:
    """Cross-validate a standardised nearest-center model on the 'all' and 'selected' feature sets.

    The selection, centers and variances are computed from the training folds only. Returns fold,
    feature_set, n_features, n_test, n_correct and accuracy.
    """
    features = data.feature_ids
    with DecisionTable(
        data, [exclude_fold(fold, n_folds) for fold in range(n_folds)]
    ) as table:
        selections = select_per_cohort(table)
        cohorts = table.load(features).cohorts
    models = {
        (fold, feature_set): CenterModel.of(
            cohort, members, standardise=True, prefer_fitting=False
        )
        for fold, (cohort, selection) in enumerate(zip(cohorts, selections))
        for feature_set, members in (("all", features), ("selected", selection.members))
    }

    def count_correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (fold, feature_set), model in models.items():
                test_rows = batch.filter(pc.equal(batch["fold"], fold))
                if test_rows.num_rows:
                    is_correct = pc.equal(
                        model.predict(test_rows)["predicted"], test_rows["label"]
                    )
                    counts = (
                        len(model.features),
                        test_rows.num_rows,
                        is_correct.true_count,
                    )
                    yield pa.record_batch(
                        [[value] for value in (fold, feature_set, *counts)],
                        column_names,
                    )

    column_names = ["fold", "feature_set", "n_features", "n_test", "n_correct"]
    return (
        data.wide(features)
        .selectExpr("*", f"{fold_sql(n_folds)} AS fold")
        .mapInArrow(
            count_correct,
            "fold long, feature_set string, n_features long, n_test long, n_correct long",
        )
        .groupBy(F.expr("int(fold) AS fold"), "feature_set", "n_features")
        .agg(F.expr("sum(n_test) AS n_test"), F.expr("sum(n_correct) AS n_correct"))
        .selectExpr("*", "n_correct / n_test AS accuracy")
    )
