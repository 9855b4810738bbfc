"""Readers for analyst-provided inputs: named feature subsets and proposed changes to them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from boxsieve.frames import collect_bounded

MAX_LISTED_ROWS = 100_000


class Trial(NamedTuple):
    """A proposal to replace ``incumbent`` with ``candidate`` in a feature subset."""

    trial_id: int
    members: frozenset[int]
    candidate: int
    incumbent: int


def read_subsets(subsets_df: DataFrame) -> dict[str, frozenset[int]]:
    """Collect (subset_name, feature_id) rows into a mapping of subset name to feature ids."""
    members: dict[str, set[int]] = {}
    distinct_df = subsets_df.select("subset_name", "feature_id").dropna().distinct()
    for name, feature in sorted(
        collect_bounded(distinct_df, "subset members", MAX_LISTED_ROWS)
    ):
        members.setdefault(name, set()).add(feature)
    return {name: frozenset(features) for name, features in members.items()}


def read_trials(
    trials_df: DataFrame, subsets: dict[str, frozenset[int]]
) -> list[Trial]:
    """Collect (trial_id, subset_name, candidate_id, incumbent_id) rows as trials.

    An unknown subset name is treated as an empty subset.
    """
    rows = trials_df.select("trial_id", "subset_name", "candidate_id", "incumbent_id")
    return [
        Trial(trial_id, subsets.get(name, frozenset()), candidate, incumbent)
        for trial_id, name, candidate, incumbent in collect_bounded(
            rows, "trials", MAX_LISTED_ROWS
        )
    ]
