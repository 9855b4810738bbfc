"""Incremental updates of a persisted selection, applied by scheduled runs as new features arrive."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxsieve.frames import collect_bounded, create_local_df
from boxsieve.functions.values import format_id_list
from boxsieve.operators.table import DecisionTable, batch_by_features
from boxsieve.operators.working import drop_features, get_loaded_features
from boxsieve.plans.rules import DEFAULT_RULES, SelectionRules, Selection
from boxsieve.plans.runs import SelectionRun, complete_runs
from boxsieve.plans.selector import decision_trace
from boxsieve.sources.dataset import OBJECT_KEY, Dataset
from boxsieve.sources.long import LongDataset
from boxsieve.sources.wide import WideDataset
from boxsieve.storage import CommitLog, ScratchDir


class _IncrementalDataset(Dataset):
    """Joins new features to the saved values of the features selected so far."""

    def __init__(self, working: DataFrame, new_data: Dataset):
        super().__init__(working.select(OBJECT_KEY))
        self._working = working
        self._arrivals = new_data

    @property
    def feature_ids(self) -> list[int]:
        return sorted(
            {*get_loaded_features(self._working), *self._arrivals.feature_ids}
        )

    def wide(self, features: Collection[int]) -> DataFrame:
        saved_features = set(get_loaded_features(self._working))
        saved_df = drop_features(self._working, saved_features.difference(features))
        return saved_df.join(
            self._arrivals.wide(set(features) - saved_features), OBJECT_KEY, "left"
        )


def update_selection(
    state_path: str,
    run_id: object,
    new_data: Dataset,
    rules: SelectionRules = DEFAULT_RULES,
) -> Selection:
    """Update the selection saved in ``state_path`` with the features of ``new_data``, in id order.

    The objects must stay the same across runs. Of the earlier features, only the selected ones are
    needed and their values are saved, so rejected ones are never read or evaluated again. A run
    takes effect atomically when it commits the ``working`` table and its part of ``trace``.
    Repeating a committed ``run_id`` is a no-op, as is a run without any new values.
    """
    commit_log = CommitLog(new_data.spark, state_path)
    last_commit = commit_log.last()
    selection = Selection.from_json(last_commit.get("selection"))
    if commit_log.has(run_id):
        return selection

    processed_ids = set(last_commit.get("decided", []))
    run = SelectionRun(
        [f for f in new_data.feature_ids if f not in processed_ids],
        rules,
        selection=selection,
    )
    data = (
        _IncrementalDataset(commit_log.table("working"), new_data)
        if last_commit
        else new_data
    )
    with DecisionTable(data) as table:
        (selection,) = complete_runs(table, [run])
        if not run.decisions:
            return selection
        working_df = table.load(selection.members).rows.wide(selection.members)
        commit_log.commit(
            {"working": working_df, "trace": decision_trace(data.spark, run.decisions)},
            key=run_id,
            run_id=str(run_id),
            n_new=len(run.decisions),
            selection=selection.to_json(),
            decided=sorted(
                processed_ids.union(decision.feature_id for decision in run.decisions)
            ),
        )
    return selection


def update_by_day(
    data: LongDataset, state_path: str, rules: SelectionRules = DEFAULT_RULES
) -> DataFrame:
    """Run :func:`update_selection` once per day of data and return :func:`daily_history`.

    A feature is assigned to the date of its latest ``arrived_at``. The rows of as many days as fit
    in one table are cleaned together, and each run then reads only its own columns.
    """
    arrival_dates_df = (
        data.rows.groupBy("feature_id").agg(F.expr("date(max(arrived_at))")).dropna()
    )
    features_by_day = defaultdict(list)
    for feature, day in collect_bounded(arrival_dates_df, "features"):
        features_by_day[day].append(feature)
    for days, features in batch_by_features(
        sorted(features_by_day), features_by_day.get, data.features_per_load
    ):
        with ScratchDir(data.spark) as scratch:
            cleaned_df = scratch.write(data.wide(features))
            for day in days:
                daily_df = drop_features(
                    cleaned_df, features.difference(features_by_day[day])
                )
                update_selection(
                    state_path,
                    day,
                    WideDataset.of_wide(daily_df, features_by_day[day]),
                    rules,
                )
    return daily_history(data.spark, state_path)


def daily_history(spark: SparkSession, state_path: str) -> DataFrame:
    """Return one row per daily run.

    The columns are run_date, n_new, and the post-run values of selected, dependency and threshold.
    """
    rows = []
    for metadata in CommitLog(spark, state_path).history():
        selection = Selection.from_json(metadata["selection"])
        run_date = date.fromisoformat(metadata["run_id"])
        selected_ids = format_id_list(selection.members)
        rows.append(
            (
                run_date,
                metadata["n_new"],
                selected_ids,
                selection.dependency,
                selection.threshold,
            )
        )
    schema = "run_date date, n_new bigint, selected string, dependency double, threshold double"
    return create_local_df(spark, rows, schema)
