"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsieve.skew import salted_join, with_group_totals
from boxsieve.storage import ScratchDir


def find_connected_components(
    raw_edges_df: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; the root is its component's smallest id.

    ``raw_edges_df`` has two id columns. Edge direction, duplicates, self-loops and nulls do not
    affect the result. Each iteration is written to ``scratch``, and the number of iterations is
    roughly logarithmic in the length of the longest path.
    """
    edges_df = scratch.write(_orient_edges(raw_edges_df))
    while not _is_star_forest(edges_df):
        edges_df = scratch.write(
            _orient_edges(_small_star_step(_large_star_step(edges_df)))
        )
    return edges_df


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    """Deduplicate edges and direct each from its larger id (``node``) to its smaller (``root``)."""
    valid_df = edges_df.toDF("a", "b").filter("a != b")
    return valid_df.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has exactly one root, and no root has a root of its own."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (id, is_node)"
    )
    flagged_df = endpoints_df.groupBy("id").agg(
        (F.bool_or("is_node") & (F.count("*") > 1)).alias("tangled")
    )
    return flagged_df.filter("tangled").isEmpty()


def _large_star_step(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbor, if smaller."""
    min_neighbors_df = (
        edges_df.groupBy("node").agg(F.min("root")).toDF("root", "onward")
    )
    joined_df = salted_join(edges_df, min_neighbors_df, ["root"], ["node"], "left")
    return joined_df.select("node", F.coalesce("onward", "root").alias("root"))


def _small_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of those neighbors."""
    stars_df = with_group_totals(edges_df, ["node"], ["root"], smallest=F.min("root"))
    return stars_df.selectExpr("if(root = smallest, node, root)", "smallest")
