"""Measure how well features and feature subsets separate the classes by counting positive objects.

``subsets`` always maps a name to a set of feature ids. Features with no values have no effect.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsieve.frames import broadcast_if_small, create_local_df
from boxsieve.operators.masks import hypercuboid_masks, masks_per_set
from boxsieve.operators.table import DecisionTable
from boxsieve.sources.dataset import Dataset
from boxsieve.storage import create_paged_frame

Subsets = Mapping[str, frozenset[int]]


def feature_relevance(data: Dataset) -> DataFrame:
    """Score each non-empty feature individually. Returns feature_id, n_positive and relevance."""
    classes = data.classes
    # With a single class, even objects with a missing value are positive.
    n_positive_sql = (
        f"{classes.n_objects}L" if len(classes) == 1 else "count_if(n_classes = 1)"
    )
    return (
        hypercuboid_masks(data)
        .groupBy("feature_id")
        .agg(F.expr(f"{n_positive_sql} AS n_positive"))
        .selectExpr("*", f"{classes.share('n_positive')} AS relevance")
    )


def subset_dependency(data: Dataset, subsets: Subsets) -> DataFrame:
    """Compute each subset's dependency. Returns subset_name, n_positive and dependency."""
    positive_df = masks_per_set(data, list(subsets.values())).filter("n_classes = 1")
    counts_df = broadcast_if_small(
        positive_df.groupBy("set_no").count(), 2 * len(subsets)
    )
    return (
        _build_subset_index(data, subsets)
        .join(counts_df, "set_no", "left")
        .selectExpr(
            "subset_name",
            "nvl(count, 0) AS n_positive",
            f"{data.classes.share('n_positive')} AS dependency",
        )
    )


def feature_significance(data: Dataset, subsets: Subsets) -> DataFrame:
    """Compute the drop in each subset's dependency when each of its features is removed.

    Returns subset_name, feature_id, n_lost and significance.
    """
    leave_one_out = {
        (name, f): members - {f}
        for name, members in subsets.items()
        for f in sorted(members)
    }
    rows = []
    with DecisionTable(data) as table:
        counts = table.count([*subsets.values(), *leave_one_out.values()])
        for (name, feature), remaining in leave_one_out.items():
            n_lost = counts[subsets[name]] - counts[remaining]
            rows.append((name, feature, n_lost, table.share(n_lost)))
    schema = "subset_name string, feature_id bigint, n_lost bigint, significance double"
    return create_local_df(data.spark, rows, schema)


def candidate_gain(data: Dataset, subsets: Subsets) -> DataFrame:
    """Compute each subset's dependency gain from adding each non-empty feature it does not contain.

    Returns subset_name, feature_id, dependency (with the feature added), n_gained and gain.
    """

    def generate_rows(table: DecisionTable) -> Iterator[tuple]:
        for features in table.features_with_values(
            beside=set().union(*subsets.values())
        ):
            extended = {
                (name, f): subsets[name] | {f}
                for name, f in _list_candidate_pairs(subsets, features)
            }
            counts = table.count([*subsets.values(), *extended.values()])
            for (name, feature), members in extended.items():
                n_after = counts[members]
                n_gained = n_after - counts[subsets[name]]
                yield name, feature, table.share(n_after), n_gained, table.share(
                    n_gained
                )

    schema = "subset_name string, feature_id long, dependency double, n_gained long, gain double"
    with DecisionTable(data) as table:
        return create_paged_frame(data.spark, generate_rows(table), schema)


def relevance_filter(data: Dataset, subsets: Subsets) -> DataFrame:
    """Return the features outside each subset whose relevance is strictly above its threshold.

    The threshold is the subset's dependency divided by its size. Returns subset_name, feature_id,
    relevance and threshold.
    """

    def generate_rows(table: DecisionTable) -> Iterator[tuple]:
        for features in table.features_with_values(
            beside=set().union(*subsets.values())
        ):
            counts = table.count(
                [*subsets.values(), *(frozenset([f]) for f in features)]
            )
            for name, feature in _list_candidate_pairs(subsets, features):
                relevance = table.share(counts[frozenset([feature])])
                threshold = table.share(counts[subsets[name]]) / max(
                    len(subsets[name]), 1
                )
                if relevance > threshold:
                    yield name, feature, relevance, threshold

    schema = "subset_name string, feature_id bigint, relevance double, threshold double"
    with DecisionTable(data) as table:
        return create_paged_frame(data.spark, generate_rows(table), schema)


def _list_candidate_pairs(
    subsets: Subsets, features: Sequence[int]
) -> list[tuple[str, int]]:
    return [
        (name, f)
        for name, members in subsets.items()
        for f in features
        if f not in members
    ]


def class_approximations(data: Dataset, subsets: Subsets) -> DataFrame:
    """Count the objects in each class's lower (certain) and upper (possible) approximation.

    Returns one row per subset and class: subset_name, label, n_objects, n_certain, n_possible and
    certainty (n_certain / n_possible).
    """
    return (
        masks_per_set(data, list(subsets.values()))
        # Pre-aggregate so that each distinct mask is unpacked only once.
        .groupBy("set_no", "mask", "n_classes")
        .count()
        .selectExpr("*", f"explode({data.classes.ranks}) AS class_index")
        .filter(data.classes.layout.holds("mask", "class_index"))
        .groupBy("set_no", "class_index")
        .agg(
            F.expr("sum(if(n_classes = 1, count, 0)) AS n_certain"),
            F.expr("sum(count) AS n_possible"),
        )
        .join(
            broadcast_if_small(_build_subset_index(data, subsets), len(subsets)),
            "set_no",
        )
        .join(data.classes.lookup, "class_index")
        .select("subset_name", "label", "n_objects", "n_certain", "n_possible")
        .selectExpr("*", "n_certain / n_possible AS certainty")
    )


def _build_subset_index(data: Dataset, subsets: Subsets) -> DataFrame:
    return create_local_df(
        data.spark, enumerate(subsets), "set_no int, subset_name string"
    )
