"""Detect drift between sites using leave-one-site-out validation of class ranges."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsieve.functions.values import quoted, value_column
from boxsieve.skew import lookup_join
from boxsieve.sources.dataset import OBJECT_KEY
from boxsieve.sources.wide import WideDataset
from boxsieve.storage import materialize


def site_drift(
    data: WideDataset, site_column: str, features: Collection[int]
) -> DataFrame:
    """Test each site's objects against the classes and ranges of all objects outside that site.

    Returns the site, n_objects, and the number of objects that match only their own class
    (n_certain), their own and others (n_ambiguous), only others (n_wrong) or none (n_unfit).
    ``drift`` is the fraction in the last two groups. Objects with a null site contribute to the
    ranges but are not tested.

    Holding out a site changes a range bound only if the bound comes from that site. Each bound is
    therefore stored with its site and the next best value, so two scans cover any number of sites.
    """
    columns = [value_column(feature) for feature in sorted(features)]
    site_sql = f"{quoted(site_column)} AS site"
    objects_df = data.wide(features).selectExpr(*OBJECT_KEY, *columns, site_sql)

    def holdout_bound_sql(bound: str) -> str:
        return f"if({bound}.site <=> site, {bound}_next, {bound}.value)"

    range_checks = (
        f"({c} IS NULL OR nvl({c} <= {holdout_bound_sql(f'{c}_hi')} AND -{c} <= {holdout_bound_sql(f'{c}_lo')}, false))"
        for c in columns
    )
    match_sql = " AND ".join(["NOT only_site <=> site", *range_checks])
    pairs_df = objects_df.dropna(subset="site").selectExpr(
        "*", f"explode({data.classes.ranks}) AS class_index"
    )
    bounds_df = _compute_range_bounds(objects_df, columns).join(
        data.classes.lookup, "label"
    )
    bounds_df = bounds_df.drop("n_objects").withColumnRenamed("label", "other")
    n_values = len(data.classes) * (3 + 6 * len(columns))
    return (
        lookup_join(
            pairs_df, bounds_df, ["class_index"], ["object_id"], max_values=n_values
        )
        .withColumn("fits", F.expr(match_sql))
        .groupBy("site", "object_id")
        .agg(
            F.expr("bool_or(fits AND other = label) AS own"),
            F.expr("bool_or(fits AND other <> label) AS others"),
        )
        .groupBy(F.col("site").alias(site_column))
        .agg(
            F.expr("count(*) AS n_objects"),
            F.expr("count_if(own AND NOT others) AS n_certain"),
            F.expr("count_if(own AND others) AS n_ambiguous"),
            F.expr("count_if(others AND NOT own) AS n_wrong"),
            F.expr("count_if(NOT own AND NOT others) AS n_unfit"),
            F.expr("count_if(NOT own) / count(*) AS drift"),
        )
    )


def _compute_range_bounds(objects_df: DataFrame, columns: list[str]) -> DataFrame:
    """Return, per class, each bound with its site, the bound excluding that site, and only_site.

    Lower bounds are negated so that every bound can be computed as a maximum.
    """
    bound_exprs = {
        f"{c}_{suffix}": f"{sign}{c}"
        for c in columns
        for suffix, sign in (("lo", "-"), ("hi", ""))
    }
    site_bounds_df = objects_df.groupBy("label", "site").agg(
        F.expr("count(*) AS n_objects"),
        *(
            F.expr(f"max({expr}) AS {bound}_here")
            for bound, expr in bound_exprs.items()
        ),
    )
    site_bounds_df = materialize(site_bounds_df)
    class_bounds_df = site_bounds_df.groupBy("label").agg(
        F.expr("if(count(*) = 1, max(site), NULL) AS only_site"),
        *(
            F.expr(f"max(struct({bound}_here AS value, site)) AS {bound}")
            for bound in bound_exprs
        ),
    )
    fallback_bounds = (
        F.expr(
            f"max({bound}_here) FILTER (WHERE NOT site <=> {bound}.site) AS {bound}_next"
        )
        for bound in bound_exprs
    )
    grouped = lookup_join(site_bounds_df, class_bounds_df, ["label"], ["site"]).groupBy(
        class_bounds_df.columns
    )
    return grouped.agg(F.expr("count(*) AS n_sites"), *fallback_bounds)
