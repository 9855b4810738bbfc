"""Class bitmasks: the candidate classes of a value, or of an object on a feature set."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsieve.frames import union_all
from boxsieve.functions.masks import WORD_BITS, array_sql
from boxsieve.functions.values import is_in_ids
from boxsieve.operators.statistics import class_intervals
from boxsieve.skew import lookup_join
from boxsieve.sources.dataset import OBJECT_KEY, Classes, Dataset

# A wider aggregate would generate a method that is too long for the JVM to compile.
WORDS_PER_AGGREGATE = 32


def hypercuboid_masks(
    data: Dataset, features: Collection[int] | None = None
) -> DataFrame:
    """Compute the mask of classes whose range contains each value of ``features`` (default: all).

    Returns object_id, feature_id, value, label, mask and n_classes.
    """
    cells = data.cells(features)
    n_features = len(data.feature_ids if features is None else features)
    return add_class_masks(cells, class_intervals(cells), data.classes, n_features)


def add_class_masks(
    cells: DataFrame, intervals: DataFrame, classes: Classes, n_features: int
) -> DataFrame:
    """Add mask and n_classes to ``cells``, given the ranges of at most ``n_features`` features.

    A range join would pair every value with every class. Instead, two binary searches count the
    ranges that start at or below the value and those that end below it. The mask contains the
    classes whose range has started but not ended.
    """
    layout = classes.layout
    index_size = n_features * 2 * (layout.n_classes + 1) * (1 + len(layout.words))
    index_df = _build_range_index(intervals, classes)
    joined_df = lookup_join(
        cells, index_df, ["feature_id"], cells.columns, max_values=index_size
    )
    joined_df = joined_df.selectExpr("*", "0 AS started", "0 AS ended")
    for power in reversed(range(layout.n_classes.bit_length())):
        step = 1 << power
        joined_df = joined_df.selectExpr(
            "* EXCEPT (started, ended)",
            f"started + if(get(lows, started + {step - 1}) <= value, {step}, 0) AS started",
            f"ended + if(get(highs, ended + {step - 1}) < value, {step}, 0) AS ended",
        )
    mask = array_sql(
        f"opened[{word}][started] ^ closed[{word}][ended]" for word in layout.words
    )
    return joined_df.selectExpr(
        *cells.columns, f"{mask} AS mask", "bigint(started - ended) AS n_classes"
    )


def _build_range_index(intervals: DataFrame, classes: Classes) -> DataFrame:
    """Build one row per feature with its sorted range bounds and the class mask of each prefix.

    A mask word changes only at the bounds of its own 64 classes and is repeated in between, so the
    index is built in time proportional to its size.
    """

    def prefix_masks_sql(bounds: str) -> str:
        indexed = f"transform({bounds}, (edge, place) -> named_struct('at', place, 'edge', edge))"
        by_word = f"""transform(sequence(0, {classes.layout.words[-1]}),
            word -> filter({indexed}, e -> e.edge.class_index div {WORD_BITS} = word))"""
        bit = f"shiftleft(1L, e.edge.class_index % {WORD_BITS})"
        prefix = f"aggregate(slice(own, 1, n), 0L, (bits, e) -> bits | {bit})"
        n_repeats = f"coalesce(get(own, n).at, size({bounds})) - coalesce(get(own, n - 1).at, -1)"
        runs = f"transform(sequence(0, size(own)), n -> array_repeat({prefix}, {n_repeats}))"
        return f"transform({by_word}, own -> flatten({runs}))"

    return (
        intervals.join(classes.lookup, "label")
        .groupBy("feature_id")
        .agg(
            F.expr("sort_array(collect_list(struct(lo, class_index))) AS starts"),
            F.expr("sort_array(collect_list(struct(hi, class_index))) AS ends"),
        )
        .selectExpr(
            "feature_id",
            "starts.lo AS lows",
            "ends.hi AS highs",
            f"{prefix_masks_sql('starts')} AS opened",
            f"{prefix_masks_sql('ends')} AS closed",
        )
    )


def masks_per_set(data: Dataset, feature_sets: Sequence[Collection[int]]) -> DataFrame:
    """One row per set and object: set_no, object_id, label, mask, n_classes.

    ``set_no`` is the set's place in ``sets``. An object without any value in it fits every class.
    """
    batch_size = max(1, WORDS_PER_AGGREGATE // len(data.classes.layout.words))
    indexed = list(enumerate(feature_sets))
    if not indexed:
        return _intersect_masks(data, {0: ()}).filter("false")
    batches = (
        dict(indexed[i : i + batch_size])
        for i in range(0, len(feature_sets), batch_size)
    )
    return union_all(_intersect_masks(data, batch) for batch in batches)


def _intersect_masks(
    data: Dataset, feature_sets: Mapping[int, Collection[int]]
) -> DataFrame:
    """Intersect each object's masks over several sets in one aggregate, with a column per word."""
    layout = data.classes.layout
    agg_exprs = (
        f"bit_and(mask[{word}]) FILTER (WHERE {is_in_ids('feature_id', features)})"
        f" AS s{set_no}_{word}"
        for set_no, features in feature_sets.items()
        for word in layout.words
    )
    value_masks_df = hypercuboid_masks(data, set().union(*feature_sets.values()))
    object_masks_df = value_masks_df.groupBy(OBJECT_KEY).agg(*map(F.expr, agg_exprs))

    def mask_struct_sql(set_no: int) -> str:
        mask = array_sql(
            f"nvl(s{set_no}_{word}, {layout.full_word(word)})" for word in layout.words
        )
        return f"struct({set_no} AS set_no, {mask} AS mask)"

    return (
        data.objects.join(object_masks_df, OBJECT_KEY, "left")
        .selectExpr(
            *OBJECT_KEY, f"inline({array_sql(map(mask_struct_sql, feature_sets))})"
        )
        .selectExpr(
            "set_no", *OBJECT_KEY, "mask", f"{layout.size('mask')} AS n_classes"
        )
    )


def subset_masks(data: Dataset, features: Collection[int]) -> DataFrame:
    """The classes each object fits on one set: object_id, label, mask, n_classes."""
    return masks_per_set(data, [features]).drop("set_no")


def positive_region(data: Dataset, features: Collection[int]) -> DataFrame:
    """Return the objects that match exactly one class, their own, on ``features``."""
    return subset_masks(data, features).filter("n_classes = 1").select(OBJECT_KEY)


def boundary_region(data: Dataset, features: Collection[int]) -> DataFrame:
    """The objects that the set leaves ambiguous: object_id, label, mask, n_classes."""
    return subset_masks(data, features).filter("n_classes > 1")


def with_mask_text(data: Dataset, masks_df: DataFrame) -> DataFrame:
    """Format the ``mask`` column as one '0' or '1' per class, in ascending label order."""
    return masks_df.withColumn("mask", F.expr(data.classes.layout.text("mask")))
