"""Independent feature selection per site, for many sites with highly skewed sizes."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsieve.frames import (
    broadcast_if_small,
    collect_bounded,
    get_column_type,
    run_concurrently,
    create_local_df,
)
from boxsieve.functions.blocks import Block, as_values
from boxsieve.functions.values import format_id_list, quoted, value_column
from boxsieve.operators.table import COHORTS_PER_TABLE, PILOT_OBJECTS, DecisionTable
from boxsieve.plans.rules import DEFAULT_RULES, SelectionRules, Selection
from boxsieve.plans.runs import select_per_cohort
from boxsieve.sources.wide import WideDataset
from boxsieve.storage import ScratchDir

# A site with more values than this is never loaded into a single task.
MAX_TASK_VALUES = 1_000_000

_RESULT_COLUMNS = (
    "n_objects bigint, n_classes bigint, selected string, dependency double"
)


def select_per_site(
    data: WideDataset,
    site_column: str,
    rules: SelectionRules = DEFAULT_RULES,
    max_task_values: int = MAX_TASK_VALUES,
) -> DataFrame:
    """Select features for each site independently, using its own classes, ranges and centers.

    ``data`` must contain ``site_column``; objects with a null site are dropped. Returns that
    column, n_objects, n_classes, selected and dependency.

    Each small site is processed in a single task, so all of them together cost one shuffle. Large
    sites are processed across the whole cluster, like any other dataset.
    """
    features = data.feature_ids
    df = data.wide(features).selectExpr(
        f"{quoted(site_column)} AS site",
        "object_id",
        "label",
        *map(value_column, features),
    )
    df = df.filter("site IS NOT NULL")
    site_type = get_column_type(df, "site")
    schema = f"site {site_type}, {_RESULT_COLUMNS}"

    counts_df = df.groupBy("site").count()
    large_sites_df = counts_df.filter(
        f"count > {max_task_values // max(len(features), 1)}"
    ).select("site")
    large_sites = sorted(
        site for (site,) in collect_bounded(large_sites_df, "large sites")
    )
    large_results = []
    if large_sites:
        site_batches = (
            (site, i // COHORTS_PER_TABLE) for i, site in enumerate(large_sites)
        )
        lookup_df = create_local_df(
            data.spark, site_batches, f"site {site_type}, turn int"
        )
        lookup_df = broadcast_if_small(lookup_df, 2 * len(large_sites))
        large_results = _select_on_cluster(
            df.join(lookup_df, "site"), large_sites, features, rules
        )
        df = df.join(lookup_df, "site", "left_anti")

    def select_in_task(site_table: pa.Table) -> pa.Table:
        labels = pc.unique(site_table["label"])
        values = {
            feature: as_values(site_table[value_column(feature)])
            for feature in features
        }
        block = Block(
            pc.index_in(site_table["label"], labels).to_numpy(), len(labels), values
        )
        selection = Selection()
        for feature in features:
            if not np.isnan(values[feature]).all():
                selection, _ = rules.decide(block, selection, feature)
        return pa.table(
            {
                "site": site_table["site"].take([0]),
                "n_objects": [block.n_objects],
                "n_classes": [len(labels)],
                "selected": [format_id_list(selection.members)],
                "dependency": [selection.dependency],
            }
        )

    small_results_df = (
        df.drop("object_id").groupBy("site").applyInArrow(select_in_task, schema)
    )
    results_df = small_results_df.unionByName(
        create_local_df(data.spark, large_results, schema)
    )
    return results_df.withColumnRenamed("site", site_column)


def _select_on_cluster(
    df: DataFrame, sites: list, features: list[int], rules: SelectionRules
) -> list:
    """Select features in batches of sites, partitioned by ``turn`` so each scans only its rows."""

    def select_batch(staged_df: DataFrame, batch_index: int) -> list[tuple]:
        batch_sites = sites[
            batch_index * COHORTS_PER_TABLE : (batch_index + 1) * COHORTS_PER_TABLE
        ]
        data = WideDataset.of_wide(staged_df.filter(f"turn = {batch_index}"), features)
        cohorts = [
            F.when(F.col("site") == site, F.col("label")) for site in batch_sites
        ]
        with DecisionTable(
            data, cohorts, pilot_objects=PILOT_OBJECTS * len(batch_sites)
        ) as table:
            selections = select_per_cohort(table, rules)
        return [
            (
                site,
                cohort.n_objects,
                len(cohort.labels),
                format_id_list(selection.members),
                selection.dependency,
            )
            for site, cohort, selection in zip(batch_sites, table.cohorts, selections)
        ]

    with ScratchDir(df.sparkSession) as scratch:
        staged_df = scratch.write(df, ["turn"])
        batch_indices = range(math.ceil(len(sites) / COHORTS_PER_TABLE))
        results = run_concurrently(
            df.sparkSession,
            *(partial(select_batch, staged_df, i) for i in batch_indices),
        )
    return [row for batch_rows in results for row in batch_rows]
