"""Rank correlations, which detect feature redundancy that class ranges miss."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from boxsieve.frames import is_broadcastable, repartition_by_row_count
from boxsieve.functions.values import format_id_list, is_in_ids
from boxsieve.ordering import with_row_number
from boxsieve.skew import lookup_join
from boxsieve.sources.dataset import Dataset
from boxsieve.storage import ScratchDir, materialize

#: Ties are resolved within buckets of this many consecutive row numbers.
STRETCH = 4096

_TIE_KEY = ["feature_id", "value"]


def rank_correlations(data: Dataset, selected: Collection[int]) -> DataFrame:
    """Correlate every non-empty feature with each ``selected`` feature other than itself.

    Returns feature_id, selected_id, is_selected (whether feature_id is selected), n_objects (the
    number with both values) and correlation. This is the Pearson correlation, over those objects,
    of the ranks that :func:`rank_feature_values` computes across all objects. It is null if either
    feature is constant on those objects, including when there are fewer than two.
    """
    is_selected = is_in_ids("feature_id", selected)
    with ScratchDir(data.spark) as scratch:
        cells_df, n_cells = _write_and_count(data.cells().drop("label"), scratch)
        ranks_df = repartition_by_row_count(
            rank_feature_values(cells_df, scratch, n_cells), n_cells, "object_id"
        )
        selected_ranks = F.collect_list(
            F.expr(f"if({is_selected}, struct(feature_id, rank), NULL)")
        )
        ranks_df = ranks_df.withColumn(
            "chosen", selected_ranks.over(Window.partitionBy("object_id"))
        )
        # Keep objects with no value for any selected feature, so every feature is in the aggregate.
        rank_pairs_df = ranks_df.selectExpr(
            "feature_id", "rank AS x", "inline_outer(chosen) AS (selected_id, y)"
        )
        correlations_df = rank_pairs_df.groupBy("feature_id", "selected_id").agg(
            F.expr("count(*) AS n_objects"),
            F.expr(
                """if(min(x) < max(x) AND min(y) < max(y),
                    covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)), NULL) AS correlation"""
            ),
        )
        correlations_df = scratch.write(correlations_df)
        features_df = correlations_df.select("feature_id").distinct()
        feature_pairs_df = features_df.selectExpr(
            "feature_id",
            f"explode(cast(array({format_id_list(selected)}) AS ARRAY<BIGINT>)) AS selected_id",
            f"{is_selected} AS is_selected",
        )
        feature_pairs_df = feature_pairs_df.filter("feature_id != selected_id")
        result_df = feature_pairs_df.join(
            correlations_df, ["feature_id", "selected_id"], "left"
        )
        return materialize(result_df.fillna(0, "n_objects"))


def rank_feature_values(
    cells_df: DataFrame, scratch: ScratchDir, n_cells: int | None = None
) -> DataFrame:
    """Return object_id, feature_id and rank: each value's 1-based ascending rank in its feature.

    Ties get their average rank. Each feature is sorted across the whole cluster, and heavily skewed
    values are spread across partitions too. ``cells_df`` is scanned more than once. ``n_cells`` is
    only used to size the partitions; if omitted, the cells are counted first.
    """
    if n_cells is None:
        n_cells = cells_df.count()
    # Adding zero normalizes -0.0 to 0.0.
    cells_df = cells_df.withColumn("value", F.col("value") + 0.0)
    numbered_df = with_row_number(
        cells_df, [*_TIE_KEY, "object_id"], "place", scratch, n_cells
    )
    bucketed_df = numbered_df.selectExpr("*", f"place div {STRETCH} AS stretch")

    # Find each feature's minimum per bucket; these include its overall minimum. Equal values are
    # adjacent, so a tie that crosses a bucket boundary is the minimum of the next bucket.
    minima_df = bucketed_df.groupBy("stretch", "feature_id").agg(
        F.expr("min(value) AS value")
    )
    minima_df, n_minima = _write_and_count(
        minima_df.select(_TIE_KEY).distinct(), scratch
    )
    # Each lookup table below has at most three values per minimum, so only large ones need sizing.
    max_values = 3 * n_minima if is_broadcastable(3 * n_minima) else None
    spans = lookup_join(
        numbered_df, minima_df, _TIE_KEY, ["object_id"], max_values=max_values
    ).groupBy(_TIE_KEY)
    spans = scratch.write(
        spans.agg(F.expr("min(place) AS lo"), F.expr("max(place) AS hi"))
    )
    cross_bucket_df = spans.selectExpr(*_TIE_KEY, "(lo + hi) / 2 AS across")
    offsets_df = spans.groupBy("feature_id").agg(F.expr("min(lo) - 1 AS n_earlier"))

    tie_window = Window.partitionBy("stretch", *_TIE_KEY)
    in_bucket_rank = (
        F.min("place").over(tie_window) + F.max("place").over(tie_window)
    ) / 2
    ties_df = repartition_by_row_count(bucketed_df, n_cells, "stretch").withColumn(
        "within", in_bucket_rank
    )
    ties_df = lookup_join(
        ties_df, cross_bucket_df, _TIE_KEY, ["object_id"], "left", max_values=max_values
    )
    ranks_df = lookup_join(
        ties_df, offsets_df, ["feature_id"], ["object_id"], max_values=max_values
    )
    return ranks_df.selectExpr(
        "object_id", "feature_id", "nvl(across, within) - n_earlier AS rank"
    )


def _write_and_count(df: DataFrame, scratch: ScratchDir) -> tuple[DataFrame, int]:
    """Write a DataFrame to scratch storage and count its rows in the same pass."""
    observation = Observation()
    stored_df = scratch.write(df.observe(observation, F.expr("count(*) AS n_rows")))
    return stored_df, observation.get["n_rows"]
