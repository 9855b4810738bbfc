"""Feature selection on Spark is exact regardless of the pilot sample, and is resumable."""

from __future__ import annotations

import string

import numpy as np
import pytest

from boxsieve.frames import create_local_df
from boxsieve.operators.information import feature_ranking
from boxsieve.operators.interactions import dependency_curve, pair_dependency
from boxsieve.operators.table import DecisionTable
from boxsieve.plans.assay import ProbeSelector, audit_probes, with_relevance
from boxsieve.plans.jobs import (
    select_from_matrix,
    select_from_sparse,
    select_from_vectors,
    write_reduced_dataset,
)
from boxsieve.plans.offline import greedy_forward_selection
from boxsieve.plans.rules import SelectionRules
from boxsieve.plans.runs import SelectionRun, complete_runs
from boxsieve.plans.selector import read_selected_features, select_features
from boxsieve.plans.sites import select_per_site
from boxsieve.queries import tables as standard
from boxsieve.sources.assay import read_samples
from boxsieve.sources.long import CELL_SCHEMA, LongDataset
from boxsieve.storage import CommitLog
from tests import worked_example
from tests.expected import BruteForce, assert_rows_equal, collect_rows
from tests.model import ReferenceModel
from tests.worked_example import COLUMNS, LABELS, EXPECTED_TRACE


def run_selector(data, **table_options):
    run = SelectionRun(data.feature_ids)
    with DecisionTable(data, **table_options) as table:
        complete_runs(table, [run])
    return run.decisions, table.n_passes


@pytest.mark.parametrize(
    "options",
    [{"pilot_objects": 0}, {"pilot_objects": 4}, {"features_per_load": 3}],
    ids=str,
)
def test_pilot_and_load_sizes_do_not_change_trace(spark, options):
    assert_rows_equal(
        run_selector(worked_example.as_wide(spark), **options)[0], EXPECTED_TRACE
    )


@pytest.mark.parametrize("seed", range(2))
def test_runs_with_different_orders_and_screening_share_one_table(spark, seed):
    rng = np.random.default_rng(seed)
    labels = rng.integers(0, 4, 200)
    values = rng.integers(0, 6, (14, 200)) + rng.integers(0, 9, (14, 4))[:, labels]
    columns = dict(enumerate(values.tolist(), start=1))
    model = ReferenceModel(labels, columns)
    relevance = {feature: model.dependency([feature]) for feature in columns}
    orders = [rng.permutation(model.features).tolist() for _ in range(6)]
    runs = [
        SelectionRun(order, relevance=relevance if seed else {}) for order in orders
    ]
    with DecisionTable(
        worked_example.as_wide(spark, labels, columns), pilot_objects=20
    ) as table:
        complete_runs(table.load(columns), runs)
    for run, order in zip(runs, orders):
        assert_rows_equal(run.decisions, model.select(order)[2])


def test_representative_pilot_sample_needs_single_pass(spark):
    tiled = {feature: values * 1000 for feature, values in COLUMNS.items()}
    decisions, n_passes = run_selector(
        worked_example.as_wide(spark, LABELS * 1000, tiled)
    )
    assert_rows_equal(decisions, EXPECTED_TRACE)
    assert n_passes == 1


def test_single_object_gains_are_found_in_few_passes(spark):
    labels = np.arange(5000) % 2
    base_values = np.where(np.arange(5000) < 3000, labels * 2.0 - 1, 0.0)
    columns = {feature: base_values.copy() for feature in range(1, 13)}
    for feature in range(2, 13):
        columns[feature][4001 + 2 * feature] = 1.0
    data = worked_example.as_wide(spark, labels, columns)
    decisions, n_passes = run_selector(data, pilot_objects=50)
    assert_rows_equal(decisions, ReferenceModel(labels, columns).select()[2])
    assert {decision.action for decision in decisions} == {"add"}
    assert n_passes <= 3


@pytest.mark.parametrize(
    "names, kind", [([40, -1, 29], "int"), (["b", "B", "b "], "string")]
)
def test_label_encoding_does_not_change_trace(spark, names, kind):
    data = worked_example.as_wide(
        spark, [names[label] for label in LABELS], label_type=kind
    )
    assert_rows_equal(select_features(data).trace, EXPECTED_TRACE)


@pytest.mark.parametrize(
    "modulus, selected, n_positive, actions",
    [
        (1, {1, 8, 23, 34, 39, 45, 51, 53}, 28, {"add": 8, "irrelevant": 56}),
        (
            11,
            {31, 57},
            500,
            {"add": 2, "irrelevant": 5, "discard": 1, "duel_saturated": 56},
        ),
    ],
)
def test_selects_from_embeddings_shifted_by_class(
    spark, given, modulus, selected, n_positive, actions
):
    shift_expr = f"transform(embedding, (x, i) -> x + 0.5D * ((label + 1) * (i + 1) % {modulus}))"
    df = standard.read_table(spark, given.folder, "embeddings")
    result = select_from_vectors(
        df.selectExpr("label", f"{shift_expr} AS x"), "label", "x"
    )
    assert (result.selection.members, result.selection.dependency) == (
        selected,
        n_positive / 500,
    )
    assert_rows_equal(result.trace.groupBy("action").count(), actions.items())


def test_letter_frequencies_separate_languages(spark, given):
    documents = spark.read.parquet(f"{given.folder}/documents.parquet").filter(
        "length(text) > 0"
    )
    letters = list(string.ascii_lowercase)
    freq_exprs = (
        f"regexp_count(text, '{letter}') / length(text) AS {letter}"
        for letter in letters
    )
    selection = select_from_matrix(
        documents.selectExpr("lang", *freq_exprs), "lang", letters
    ).selection
    assert (selection.members, selection.dependency) == ({1, 4, 8, 23}, 132 / 200)


def test_writes_outputs_and_report(spark, tmp_path):
    dirty_rows = [(99, 1, 0.0, 0, None), (1, None, 0.0, 0, None), (1, 1, 6.0, 0, None)]
    result = select_features(
        worked_example.as_long(spark, extra_rows=dirty_rows), str(tmp_path)
    )
    assert collect_rows(read_selected_features(spark, str(tmp_path))) == [(8,), (11,)]
    assert_rows_equal(CommitLog(spark, str(tmp_path)).table("trace"), EXPECTED_TRACE)
    assert (result.report["n_objects"], result.report["n_repeated_or_left_out"]) == (
        12,
        3,
    )
    assert CommitLog(spark, str(tmp_path)).last()["report"]["elapsed_seconds"] > 0


def test_interrupted_job_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    data = worked_example.as_wide(spark)
    data.features_per_load = 7
    original_decide = SelectionRules.decide
    evaluated_features = []

    def fail_on_second_load(rules, measures, before, feature, relevance):
        if feature > 7:
            raise InterruptedError
        return original_decide(rules, measures, before, feature, relevance)

    def spy_decide(rules, measures, before, feature, relevance):
        evaluated_features.append(feature)
        return original_decide(rules, measures, before, feature, relevance)

    monkeypatch.setattr(SelectionRules, "decide", fail_on_second_load)
    with pytest.raises(InterruptedError):
        select_features(data, str(tmp_path))
    monkeypatch.setattr(SelectionRules, "decide", spy_decide)
    result = select_features(data, str(tmp_path))
    assert min(evaluated_features) == 8
    assert_rows_equal(result.trace, EXPECTED_TRACE)
    with pytest.raises(ValueError, match="another run"):
        select_features(data, str(tmp_path), seed=1)


def test_selection_is_recomputed_when_input_changes(spark, tmp_path):
    input_path = str(tmp_path / "table")
    output_path = str(tmp_path / "output")

    def run_selection(columns, rows=None):
        if rows:
            create_local_df(spark, rows, "label int, a int, b int").write.parquet(
                input_path, "append"
            )
        result = select_from_matrix(
            spark.read.parquet(input_path), "label", columns, output_path
        )
        return result.selection.members, result.report["n_passes"] > 0

    assert run_selection("ab", [(0, 0, 5), (1, 1, 5)]) == ({1}, True)
    assert run_selection("ab") == ({1}, False)
    assert run_selection("ba") == ({2}, True)
    assert run_selection("ba", [(0, 1, 5), (1, 0, 6)]) == ({1}, True)


def test_long_format_table_with_many_features_is_prescreened(spark):
    rng = np.random.default_rng(5)
    features = range(LongDataset.max_load + 50)
    columns = {f: rng.integers(0, 9, 12).tolist() for f in features}
    cells = [
        (object_id, feature, float(value), label, None)
        for feature, values in columns.items()
        for (object_id, label), value in zip(worked_example.OBJECTS, values)
    ]
    rows = create_local_df(spark, [*cells, (1, -1, None, 0, None)], CELL_SCHEMA)
    result = select_features(LongDataset(worked_example.objects(spark), rows))
    assert_rows_equal(result.trace, ReferenceModel(LABELS, columns).select()[2])
    assert result.report["n_repeated_or_left_out"] == 1


def test_sparse_selection_is_paginated_and_resumable(
    spark, given, tmp_path, monkeypatch
):
    monkeypatch.setattr("boxsieve.plans.runs.PAGE_FEATURES", 6)
    lines = standard.read_table(spark, given.folder, "sparse_lines")
    expected = given.sparse.select()[2]
    assert_rows_equal(select_from_sparse(lines, str(tmp_path)).trace, expected)
    resumed = select_from_sparse(lines, str(tmp_path))
    assert_rows_equal(resumed.trace, expected)
    assert resumed.report["n_passes"] == 0


def test_rejects_non_numeric_columns(spark):
    schema = "label string, f int, g string, h array<string>"
    df = create_local_df(spark, [("a", 1, "2", ["x"])], schema)
    with pytest.raises(TypeError, match="not numeric: g, absent"):
        select_from_matrix(df, "label", ["f", "g", "absent"])
    with pytest.raises(TypeError, match="array of numbers"):
        select_from_vectors(df, "label", "h")


def test_constant_features_give_empty_selection(spark):
    result = select_features(
        worked_example.as_wide(spark, columns={1: [2] * 12, 2: [0] * 12})
    )
    assert result.selected.columns == ["feature_id", "relevance", "dependency"]
    assert collect_rows(result.selected) == []


def test_write_reduced_dataset_replaces_previous_output(spark, tmp_path):
    write_reduced_dataset(worked_example.as_wide(spark), str(tmp_path))
    write_reduced_dataset(
        worked_example.as_wide(spark, columns={1: COLUMNS[9]}), str(tmp_path)
    )
    commit_log = CommitLog(spark, str(tmp_path))
    assert commit_log.table("reduced").columns == ["object_id", "label", "f1"]
    assert (
        commit_log.table("reduced").count(),
        commit_log.table("selected").count(),
    ) == (12, 1)


def test_distributed_selection_for_large_sites_matches_brute_force(
    spark, odd, monkeypatch
):
    monkeypatch.setattr("boxsieve.plans.sites.COHORTS_PER_TABLE", 2)
    data = standard.load_matrix_dataset(spark, odd.folder, "site_id")
    actual = select_per_site(data, "site_id", max_task_values=16 * 10)
    assert_rows_equal(actual, BruteForce(odd).select_per_site())


@pytest.mark.parametrize("tables", ["given", "odd"], indirect=True)
def test_page_size_does_not_change_selected_probes(spark, tables, monkeypatch):
    monkeypatch.setattr("boxsieve.plans.assay.MAX_PAGE_VALUES", 500)
    probes, samples = standard.assay(spark, tables.folder)
    scored = with_relevance(probes, samples, ["probe_id"])
    decisions = ProbeSelector(samples).advance(scored, ["probe_id"], page_size=1)
    assert_rows_equal(
        decisions, [row for row in tables.assay.select()[2] if row[3] != "irrelevant"]
    )


def test_candidates_that_leave_selection_unchanged_are_evaluated_on_executors(spark):
    samples = read_samples(worked_example.objects(spark).toDF("sample_no", "diagnosis"))
    feature_by_probe = {0: 2, 1: 4, 15_000: 9}
    readings_expr = " ".join(
        f"WHEN {n} THEN array{tuple(COLUMNS[f])}" for n, f in feature_by_probe.items()
    )
    readings_expr = (
        f"CASE id {readings_expr} ELSE array{tuple(COLUMNS[5])} END AS readings"
    )
    probes = spark.range(20_000).selectExpr("id AS probe_id", readings_expr)
    scored = with_relevance(probes, samples, ["probe_id"])
    selector = ProbeSelector(samples)
    trace = selector.advance(scored, ["probe_id"], page_size=10)
    assert_rows_equal(
        trace.groupBy("action").count(), [("add", 3), ("discard", 14_998)]
    )
    assert (
        selector.selection.members == feature_by_probe.keys()
        and selector.n_fetched == 20
    )


def test_audit_scores_each_probe_once(spark, tmp_path, monkeypatch):
    samples = read_samples(worked_example.objects(spark).toDF("sample_no", "diagnosis"))
    probes = create_local_df(
        spark, COLUMNS.items(), "probe_id bigint, readings array<double>"
    )
    n_scored = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_scored.add(len(batch))
            yield batch

    def spy_with_relevance(*args):
        scored = with_relevance(*args)
        return scored.mapInArrow(count_rows, scored.schema)

    monkeypatch.setattr("boxsieve.plans.assay.with_relevance", spy_with_relevance)
    assert_rows_equal(audit_probes(probes, samples, str(tmp_path)), EXPECTED_TRACE)
    assert n_scored.value == len(COLUMNS)


def test_offline_searches_match_when_features_are_batched(spark):
    unbatched = worked_example.as_wide(spark)
    batched = worked_example.as_wide(spark)
    batched.features_per_load = 8
    for search in (
        pair_dependency,
        greedy_forward_selection,
        dependency_curve,
        feature_ranking,
    ):
        assert_rows_equal(search(batched), collect_rows(search(unbatched)))
