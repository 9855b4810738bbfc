"""Tests for selection rules and in-task computations on hand-verified and generated tables."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boxsieve.functions.blocks import Block
from boxsieve.plans.rules import SelectionRules, Selection
from tests import worked_example
from tests.expected import assert_rows_equal
from tests.model import ReferenceModel

deterministic_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def make_block(model: ReferenceModel) -> Block:
    return Block(model.own, len(model.classes), model.columns)


def build_decision_trace(
    model: ReferenceModel, rules: SelectionRules, order=None
) -> list:
    block = make_block(model)
    selection = Selection()
    trace = []
    for feature in order or model.features:
        selection, decision = rules.decide(block, selection, feature)
        trace.append(decision)
    return trace


@st.composite
def models(draw) -> ReferenceModel:
    """Generate low-cardinality tables so that ties, shared range bounds and nulls are common."""
    labels = draw(st.lists(st.integers(0, 3), min_size=1, max_size=14))
    column_strategy = st.lists(
        st.none() | st.integers(-2, 6), min_size=len(labels), max_size=len(labels)
    )
    column_pool = draw(st.lists(column_strategy, min_size=1, max_size=6))
    columns = draw(st.lists(st.sampled_from(column_pool), min_size=1, max_size=9))
    return ReferenceModel(labels, dict(enumerate(columns, start=1)))


EXAMPLE_BLOCK = make_block(worked_example.MODEL)


def test_worked_example_covers_every_action():
    assert_rows_equal(
        build_decision_trace(worked_example.MODEL, SelectionRules()),
        worked_example.EXPECTED_TRACE,
    )
    assert_rows_equal(worked_example.MODEL.select()[2], worked_example.EXPECTED_TRACE)


def test_pairwise_comparison_scores():
    rules = SelectionRules()
    members = frozenset([2, 4])
    for comparison, expected in [
        (rules.duel_boundary(EXAMPLE_BLOCK, members, 6, 2), (0.154261, 0.191092, 2)),
        (rules.duel_boundary(EXAMPLE_BLOCK, members, 7, 4), (0.198871, 0.191092, 7)),
        (rules.duel_saturated(EXAMPLE_BLOCK, 10, 9), (0.826043, 0.888133, 9)),
        (rules.duel_saturated(EXAMPLE_BLOCK, 11, 9), (0.898423, 0.888133, 11)),
    ]:
        assert comparison == pytest.approx(expected, abs=1e-6)


def test_seed_breaks_ties():
    assert SelectionRules(seed=42).duel_saturated(EXAMPLE_BLOCK, 12, 11).kept_id == 11
    assert SelectionRules(seed=1).duel_saturated(EXAMPLE_BLOCK, 12, 11).kept_id == 12


def test_redundant_subset_returns_largest_across_restarts():
    members = frozenset([2, 4, 8])
    assert SelectionRules().redundant_subset(EXAMPLE_BLOCK, members, 1) == {2, 4}
    single_restart_results = {
        SelectionRules(1, seed).redundant_subset(EXAMPLE_BLOCK, members, 1)
        for seed in range(20)
    }
    assert single_restart_results == {frozenset([2, 4]), frozenset([8])}


def test_selection_depends_on_arrival_order():
    trace = build_decision_trace(
        worked_example.MODEL, SelectionRules(), order=range(12, 0, -1)
    )
    assert Selection.after(trace).members == {8, 9, 12}


def test_relevance_threshold_uses_floating_point_comparison():
    selection = Selection(dict.fromkeys([1, 2, 3], 0.0), dependency=9 / 500)
    assert 3 / 500 > selection.threshold


def test_rules_require_at_least_one_restart():
    with pytest.raises(ValueError, match="restart"):
        SelectionRules(restarts=0)


def test_block_handles_extreme_double_values():
    max_double = np.finfo(float).max
    block = Block(
        np.array([0, 0, 1, 1]),
        2,
        {1: np.array([-max_double, max_double, 5e-324, max_double])},
    )
    assert block.positives([1]) == [1]
    assert 0 < block.boundary_weights([1])[0] < 3


@deterministic_settings
@given(models(), st.integers(1, 4), st.integers(0, 50))
def test_rules_match_brute_force(model, restarts, seed):
    members, dependency, expected_trace = model.select(restarts=restarts, seed=seed)
    actual_trace = build_decision_trace(model, SelectionRules(restarts, seed))
    assert_rows_equal(actual_trace, expected_trace)
    replayed = Selection.after(actual_trace)
    assert (replayed.members, replayed.dependency) == (members, dependency)


@deterministic_settings
@given(models())
def test_only_add_action_changes_dependency(model):
    previous_dependency = 0.0
    for decision in build_decision_trace(model, SelectionRules()):
        assert (decision.dependency > previous_dependency) == (decision.action == "add")
        assert decision.dependency >= previous_dependency
        previous_dependency = decision.dependency


@deterministic_settings
@given(models())
def test_positive_counts_are_invariant_to_monotone_rescaling_and_relabeling(model):
    rescaled_columns = {
        feature: -np.exp(values) for feature, values in model.columns.items()
    }
    transformed_model = ReferenceModel(
        [-label for label in model.labels], rescaled_columns
    )
    subsets = [model.features[:size] for size in range(len(model.features) + 1)]
    assert make_block(transformed_model).positives(*subsets) == [
        model.positives(subset) for subset in subsets
    ]
