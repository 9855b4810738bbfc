"""Decision rules for incoming features. The rules only compare sums computed by a table."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from boxsieve.functions.values import digest, format_id_list
from boxsieve.operators.information import SCORE_TOLERANCE


class Measures(Protocol):
    """Sums over the objects. Sums are only comparable if they come from the same call."""

    n_objects: int

    def positives(self, *feature_sets: Collection[int]) -> Sequence[float]:
        """Return the number of positive objects for each feature set."""

    def boundary_weights(self, *feature_sets: Collection[int]) -> Sequence[float]:
        """Return the boundary objects' total membership in their own class, per feature set."""


@dataclass(frozen=True)
class Selection:
    """The selected features, their individual relevance and their joint dependency."""

    relevance: Mapping[int, float] = field(default_factory=dict)
    dependency: float = 0.0

    @property
    def members(self) -> frozenset[int]:
        return frozenset(self.relevance)

    @property
    def threshold(self) -> float:
        """The relevance a candidate must exceed: the average dependency per selected feature."""
        return self.dependency / max(len(self.relevance), 1)

    @classmethod
    def after(cls, decisions: Sequence[Decision]) -> Selection:
        """Rebuild the selection from a prefix of the decision trace."""
        evicted = {
            int(f) for decision in decisions for f in decision.removed.split(",") if f
        }
        retained = (
            decision
            for decision in decisions
            if decision.kept and decision.feature_id not in evicted
        )
        relevance = {decision.feature_id: decision.relevance for decision in retained}
        return cls(relevance, decisions[-1].dependency if decisions else 0.0)

    def to_json(self) -> dict:
        return {
            "relevance": sorted(self.relevance.items()),
            "dependency": self.dependency,
        }

    @classmethod
    def from_json(cls, payload: dict | None) -> Selection:
        """Deserialize a selection, or return an empty one if nothing was saved."""
        return (
            cls(dict(payload["relevance"]), payload["dependency"]) if payload else cls()
        )


class Decision(NamedTuple):
    """The decision record for one feature.

    ``threshold`` is the value before the decision; ``dependency`` and ``n_selected`` are after it.
    """

    feature_id: int
    relevance: float
    threshold: float
    action: str
    kept: bool
    removed: str
    dependency: float
    n_selected: int


class RedundancyResult(NamedTuple):
    action: str
    members: frozenset[int]
    dependency: float


class SwapComparison(NamedTuple):
    candidate_score: float
    incumbent_score: float
    kept_id: int


def find_dispensable_features(
    measures: Measures, members: frozenset[int], candidates: Iterable[int]
) -> list[int]:
    """Return the candidates whose individual removal from ``members`` preserves the dependency."""
    candidates = list(candidates)
    baseline, *counts_without = measures.positives(
        members, *(members - {feature} for feature in candidates)
    )
    return [
        feature
        for feature, count in zip(candidates, counts_without)
        if count == baseline
    ]


def prune_features(
    measures: Measures, members: frozenset[int], order: Iterable[int]
) -> frozenset[int]:
    """Visit features in ``order`` and drop each one that is dispensable in the remaining set.

    A feature that is indispensable in a set is also indispensable in its subsets with the same
    dependency, so it is not checked again.
    """
    dispensable = find_dispensable_features(measures, members, order)
    while dispensable:
        members -= {dispensable[0]}
        dispensable = find_dispensable_features(measures, members, dispensable[1:])
    return members


@dataclass(frozen=True)
class SelectionRules:
    """The selection parameters and the decision logic that depends on them."""

    restarts: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if self.restarts < 1:
            raise ValueError("the redundancy search needs at least one restart")

    def decide(
        self,
        measures: Measures,
        before: Selection,
        feature: int,
        relevance: float | None = None,
    ) -> tuple[Selection, Decision]:
        """Evaluate one feature. If its ``relevance`` is given and too low, nothing is measured."""
        if relevance is None:
            (relevance,) = _normalize_sums(measures, measures.positives({feature}))
        action, after = "irrelevant", before
        if relevance > before.threshold:
            action, members, dependency = self.settle(measures, before.members, feature)
            relevance_by_id = {**before.relevance, feature: relevance}
            after = Selection(
                {member: relevance_by_id[member] for member in members}, dependency
            )
        return after, Decision(
            feature,
            relevance,
            before.threshold,
            action,
            kept=feature in after.relevance,
            removed=format_id_list(before.members - after.members),
            dependency=after.dependency,
            n_selected=len(after.relevance),
        )

    def settle(
        self, measures: Measures, members: frozenset[int], candidate: int
    ) -> RedundancyResult:
        """Add a relevant candidate if it raises the dependency; otherwise try replacing members."""
        members -= {candidate}
        combined = members | {candidate}
        n_before, n_after = measures.positives(members, combined)
        (dependency,) = _normalize_sums(measures, [n_after])
        if n_after > n_before or not members:
            return RedundancyResult("add", combined, dependency)

        replaceable = self.redundant_subset(measures, members, candidate)
        if not replaceable:
            return RedundancyResult("discard", members, dependency)
        swapped = combined - replaceable
        if len(replaceable) > 1:
            return RedundancyResult("replace_many", swapped, dependency)

        (incumbent,) = replaceable
        if n_after < measures.n_objects:
            action = "duel_boundary"
            comparison = self.duel_boundary(measures, members, candidate, incumbent)
        else:
            action = "duel_saturated"
            comparison = self.duel_saturated(measures, candidate, incumbent)
        return RedundancyResult(
            action, swapped if comparison.kept_id == candidate else members, dependency
        )

    def redundant_subset(
        self, measures: Measures, members: frozenset[int], candidate: int
    ) -> frozenset[int]:
        """Find a large subset of members that becomes redundant once ``candidate`` is added.

        Each restart prunes in its own seeded order. The largest subset wins, the earliest on ties.
        """
        combined = members | {candidate}

        def run_restart(restart: int) -> frozenset[int]:
            sort_keys = {
                f: digest(self.seed, candidate, restart, f)
                for f in members - {candidate}
            }
            return prune_features(
                measures, combined, sorted(sort_keys, key=sort_keys.get)
            )

        return combined - min(map(run_restart, range(1, self.restarts + 1)), key=len)

    def duel_boundary(
        self,
        measures: Measures,
        members: frozenset[int],
        candidate: int,
        incumbent: int,
    ) -> SwapComparison:
        """Score the candidate and the incumbent by the information of the set without the other."""
        combined = members | {candidate, incumbent}
        weights = measures.boundary_weights(
            combined - {incumbent}, combined - {candidate}
        )
        return self._pick(candidate, incumbent, *_normalize_sums(measures, weights))

    def duel_saturated(
        self, measures: Measures, candidate: int, incumbent: int
    ) -> SwapComparison:
        """Score the candidate and the incumbent individually, by relevance plus information.

        Used for sets with no boundary objects, where :meth:`duel_boundary` has nothing to compare.
        """
        relevance = _normalize_sums(
            measures, measures.positives({candidate}, {incumbent})
        )
        information = _normalize_sums(
            measures, measures.boundary_weights({candidate}, {incumbent})
        )
        return self._pick(candidate, incumbent, *map(sum, zip(relevance, information)))

    def _pick(
        self,
        candidate: int,
        incumbent: int,
        candidate_score: float,
        incumbent_score: float,
    ) -> SwapComparison:
        if abs(candidate_score - incumbent_score) > SCORE_TOLERANCE:
            candidate_wins = candidate_score > incumbent_score
        else:
            candidate_wins = digest(self.seed, candidate, "tie") < "8"
        return SwapComparison(
            candidate_score, incumbent_score, candidate if candidate_wins else incumbent
        )


DEFAULT_RULES = SelectionRules()


def _normalize_sums(measures: Measures, sums: Iterable[float]) -> list[float]:
    return [total / max(measures.n_objects, 1) for total in sums]
