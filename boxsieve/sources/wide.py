"""Wide-format tables: one row per object, with features in numeric columns or one array column."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, NumericType

from boxsieve.functions.masks import array_sql
from boxsieve.functions.values import digest, finite_or_null, quoted, value_column
from boxsieve.sources.dataset import OBJECT_KEY, Dataset
from boxsieve.storage import fingerprint, repartition_small_input


class WideDataset(Dataset):
    """A dataset whose features are row-level SQL expressions, so operators need no shuffle."""

    wide_is_costly = False

    def __init__(
        self,
        df: DataFrame,
        expressions: Mapping[int, str],
        passthrough_columns: Sequence[str] = (),
    ):
        """Wrap rows with a unique ``object_id`` and a ``label``; unlabelled rows are not objects.

        ``expressions`` maps each feature id to a SQL expression of type double.
        ``passthrough_columns`` are included alongside the features in :meth:`wide`.
        """
        super().__init__(_filter_labelled(df).select(OBJECT_KEY))
        self.frame = df
        self.expressions = dict(expressions)
        self.carried = list(passthrough_columns)

    @staticmethod
    def of_wide(df: DataFrame, features: Collection[int]) -> WideDataset:
        """Create a dataset from the output of :meth:`Dataset.wide`."""
        return WideDataset(df, {feature: value_column(feature) for feature in features})

    @property
    def feature_ids(self) -> list[int]:
        return sorted(self.expressions)

    def with_rows(self, df: DataFrame) -> WideDataset:
        """Return a dataset with the same features over ``df``, e.g. a subset of ``self.frame``."""
        return type(self)(df, self.expressions, self.carried)

    def of_objects(self, objects: DataFrame) -> WideDataset:
        """Filter the dataset to the given objects."""
        return self.with_rows(self.frame.join(objects, OBJECT_KEY, "left_semi"))

    def fingerprint(self) -> str:
        return digest(fingerprint(self.frame), self.expressions)

    def wide(self, features: Collection[int]) -> DataFrame:
        return _filter_labelled(self.all_rows(features))

    def all_rows(self, features: Collection[int]) -> DataFrame:
        """Like :meth:`wide`, but including unlabelled rows."""
        value_exprs = (
            f"{finite_or_null(self._value(f))} AS {value_column(f)}"
            for f in sorted(features)
        )
        return self.frame.selectExpr(
            *OBJECT_KEY, *map(quoted, self.carried), *value_exprs
        )

    def cells(self, features: Collection[int] | None = None) -> DataFrame:
        repartitioned = self.with_rows(
            repartition_small_input(self.frame, len(self.expressions))
        )
        return Dataset.cells(repartitioned, features)

    def packed(
        self, features: Collection[int], columns: Mapping[str, Column]
    ) -> tuple[DataFrame, dict[int, int]]:
        """Return ``columns`` and a ``values`` array per object, plus each feature's array index.

        This is the cheapest format to pass to a task. Missing values are left as stored.
        """
        array_expr, positions = self._pack(sorted(features))
        labelled_df = _filter_labelled(self.frame).withColumns(dict(columns))
        return labelled_df.selectExpr(*columns, f"{array_expr} AS values"), positions

    def _pack(self, features: list[int]) -> tuple[str, dict[int, int]]:
        array_expr = f"cast({array_sql(map(self._value, features))} AS ARRAY<DOUBLE>)"
        return array_expr, {
            feature: position for position, feature in enumerate(features)
        }

    def _value(self, feature: int) -> str:
        return self.expressions.get(feature, "double(NULL)")


class _ArrayDataset(WideDataset):
    """A wide dataset whose features are the elements of the ``vector`` array column."""

    # Query plan size is independent of array length, and every scan reads the whole array anyway.
    max_load = 2048

    def _pack(self, features: list[int]) -> tuple[str, dict[int, int]]:
        array_expr, positions = super()._pack(features)
        if not features or not self.expressions.keys() >= set(features):
            return array_expr, positions
        first = features[0]
        span = features[-1] - features[0] + 1
        if span <= 2 * len(features):
            return f"slice(vector, {first}, {span})", {f: f - first for f in features}
        return (
            f"transform({array_sql(map(str, features))}, f -> get(vector, f - 1))",
            positions,
        )


def _filter_labelled(df: DataFrame) -> DataFrame:
    return df.filter("label IS NOT NULL")


def from_columns(
    df: DataFrame,
    id_column: str | None,
    label_column: str,
    feature_columns: Sequence[str],
    passthrough_columns: Sequence[str] = (),
) -> WideDataset:
    """Create a dataset from numeric columns, assigning 1-based feature ids in the given order."""
    types = {field.name: field.dataType for field in df.schema}
    invalid_columns = [
        name for name in feature_columns if not isinstance(types.get(name), NumericType)
    ]
    if invalid_columns:
        raise TypeError(
            f"these feature columns are missing or not numeric: {', '.join(invalid_columns)}"
        )
    names = dict(enumerate(feature_columns, start=1))
    value_exprs = (
        f"double({quoted(name)}) AS {value_column(f)}" for f, name in names.items()
    )
    renamed_df = df.selectExpr(
        *_key_expressions(id_column, label_column),
        *map(quoted, passthrough_columns),
        *value_exprs,
    )
    return WideDataset(
        renamed_df,
        {feature: value_column(feature) for feature in names},
        passthrough_columns,
    )


def from_arrays(
    df: DataFrame, id_column: str | None, label_column: str, array_column: str
) -> WideDataset:
    """Create a dataset from an array column, with one feature per element.

    Feature ids run from 1 to the length of the longest array among the labelled rows.
    """
    array_type = df.schema[array_column].dataType
    if not (
        isinstance(array_type, ArrayType)
        and isinstance(array_type.elementType, NumericType)
    ):
        raise TypeError(f"column {array_column} is not an array of numbers")
    renamed_df = df.selectExpr(
        *_key_expressions(id_column, label_column), f"{quoted(array_column)} AS vector"
    )
    (n_features,) = (
        _filter_labelled(renamed_df)
        .selectExpr("nvl(max(array_size(vector)), 0)")
        .first()
    )
    return _ArrayDataset(
        renamed_df, {i + 1: f"double(get(vector, {i}))" for i in range(n_features)}
    )


def with_differences(dataset: WideDataset) -> WideDataset:
    """Append pairwise feature differences, which cancel any drift common to both features."""
    base_exprs = [dataset.expressions[feature] for feature in dataset.feature_ids]
    operands = [expr if expr.isidentifier() else f"({expr})" for expr in base_exprs]
    differences = (f"{left}-{right}" for left, right in combinations(operands, 2))
    derived_exprs = dict(
        enumerate(differences, start=max(dataset.feature_ids, default=0) + 1)
    )
    return WideDataset(
        dataset.frame, dataset.expressions | derived_exprs, dataset.carried
    )


def _key_expressions(id_column: str | None, label_column: str) -> list[str]:
    """Build the ``object_id`` and ``label`` select expressions.

    The id column is optional because feature selection never reads the ids of a wide table.
    """
    object_id = "bigint(NULL)" if id_column is None else quoted(id_column)
    return [f"{object_id} AS object_id", f"{quoted(label_column)} AS label"]
