"""Sparse text rows of the form ``label index:value index:value ...``."""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame

from boxsieve.frames import collect_bounded
from boxsieve.functions.values import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    is_finite,
    matches,
    value_column,
)
from boxsieve.sources.dataset import OBJECT_KEY, Dataset
from boxsieve.storage import CommitLog, repartition_small_input

PARSE_COST_FACTOR = 100

# Possessive quantifiers keep regex matching iterative, regardless of the number of pairs per line.
BLANK = "[ \\t]"
PAIR_PATTERN = f"{INTEGER_PATTERN}:{DECIMAL_PATTERN}"
LINE_PATTERN = f"{BLANK}*+{INTEGER_PATTERN}(?:{BLANK}++{PAIR_PATTERN})*+{BLANK}*+"


def parse_sparse_lines(lines: DataFrame) -> DataFrame:
    """Parse (line_id, line) into line_id, label, indices, numbers, cause and line.

    Any validation error rejects the whole line: ``cause`` holds the reason and ``line`` the raw
    text. Both are null for valid lines.
    """
    fields_sql = "split(btrim(line, ' \\t'), '[ \\t:]++')"
    tokenized_df = repartition_small_input(lines, PARSE_COST_FACTOR).selectExpr(
        "line_id",
        "line",
        f"if({matches('line', LINE_PATTERN)}, {fields_sql}, NULL) AS fields",
    )
    pairs_sql = "array_repeat(0, int(array_size(fields) div 2))"
    typed_df = tokenized_df.selectExpr(
        "line_id",
        "line",
        "try_cast(fields[0] AS INT) AS label",
        f"transform({pairs_sql}, (pair, i) -> nvl(try_cast(fields[2 * i + 1] AS INT), 0)) AS indices",
        f"transform({pairs_sql}, (pair, i) -> double(fields[2 * i + 2])) AS numbers",
    )
    cause_sql = f"""CASE
        WHEN indices IS NULL THEN 'malformed'
        WHEN label IS NULL THEN 'bad_label'
        WHEN array_min(indices) < 1 THEN 'bad_index'
        WHEN size(array_distinct(indices)) < size(indices) THEN 'repeated_index'
        WHEN NOT ({is_finite("array_min(numbers)")} AND {is_finite("array_max(numbers)")})
            THEN 'bad_value'
    END AS cause"""
    return typed_df.selectExpr("*", cause_sql).selectExpr(
        "line_id",
        "label",
        "indices",
        "numbers",
        "cause",
        "if(cause IS NULL, NULL, line) AS line",
    )


class SparseDataset(Dataset):
    """A dataset with one object per valid parsed line. Omitted indices default to 0."""

    def __init__(self, parsed_df: DataFrame):
        self._good = parsed_df.filter("cause IS NULL")
        #: Rejected lines: line_id, line, cause.
        self.rejected = parsed_df.filter("cause IS NOT NULL").select(
            "line_id", "line", "cause"
        )
        #: All valid lines, including those without index:value pairs: line_id, label.
        self.labels = self._good.select("line_id", "label")
        super().__init__(self.labels.toDF(*OBJECT_KEY))

    @cached_property
    def feature_ids(self) -> list[int]:
        feature_ids_df = self.entries().select("feature_id").distinct()
        return sorted(
            feature for (feature,) in collect_bounded(feature_ids_df, "features")
        )

    def entries(self) -> DataFrame:
        """One row per written pair: line_id, feature_id, value, label."""
        exploded_df = self._good.selectExpr(
            "*", "posexplode(indices) AS (place, feature_id)"
        )
        return exploded_df.selectExpr(
            "line_id",
            "bigint(feature_id) AS feature_id",
            "numbers[place] AS value",
            "label",
        )

    def wide(self, features: Collection[int]) -> DataFrame:
        # array_position returns 0 for an omitted index, which selects the prepended zero.
        padded_df = self._good.selectExpr("*", "array_prepend(numbers, 0D) AS padded")
        value_exprs = (
            f"get(padded, int(array_position(indices, {feature}))) AS {value_column(feature)}"
            for feature in sorted(features)
        )
        return padded_df.selectExpr("line_id AS object_id", "label", *value_exprs)


def read_sparse_lines(lines: DataFrame, output_path: str) -> SparseDataset:
    """Parse the lines once and commit the ``parsed``, ``labels`` and ``quarantine`` tables."""
    commit_log = CommitLog(lines.sparkSession, output_path)
    dataset = SparseDataset(commit_log.write("parsed", parse_sparse_lines(lines)))
    commit_log.commit({"labels": dataset.labels, "quarantine": dataset.rejected})
    return dataset
