"""Brute-force reference implementation of feature selection, sharing no code with the library.

It stores a full object-by-class boolean matrix per feature and is deliberately unoptimized.
"""

from __future__ import annotations

import hashlib
import math
import statistics
from collections import defaultdict
from functools import cache

import numpy as np


def md5(text: object) -> str:
    return hashlib.md5(str(text).encode()).hexdigest()


def format_ids(ids) -> str:
    return ",".join(map(str, sorted(ids)))


def is_finite_value(value) -> bool:
    return value is not None and math.isfinite(value)


class ReferenceModel:
    def __init__(self, labels, columns):
        """``columns`` maps each feature to one value per object; None, NaN and inf are missing."""
        self.labels = list(labels)
        self.classes = sorted(set(self.labels))
        self.n = len(self.labels)
        self.own = np.array([self.classes.index(label) for label in self.labels], int)
        self.columns = {
            feature: np.array(
                [value if is_finite_value(value) else np.nan for value in values], float
            )
            for feature, values in columns.items()
        }
        self.features = sorted(
            f for f, x in self.columns.items() if not np.isnan(x).all()
        )
        self.ranges = cache(self._ranges)
        self.single_fits = cache(
            lambda feature: self.fits_of(feature, self.column(feature))
        )

    @classmethod
    def from_long(cls, label_rows, cell_rows) -> ReferenceModel:
        """Build a model from (id, label) and (id, feature, value, label) rows.

        Invalid and conflicting rows are dropped. The model's ``ids`` holds the object IDs.
        """
        labels_by_id = defaultdict(set)
        values_by_cell = defaultdict(set)
        for object_id, label in label_rows:
            if object_id is not None and label is not None:
                labels_by_id[object_id].add(label)
        object_labels = {
            object_id: min(labels)
            for object_id, labels in labels_by_id.items()
            if len(labels) == 1
        }
        for object_id, feature, value, label in cell_rows:
            if (
                object_id in object_labels
                and label == object_labels[object_id]
                and feature is not None
                and is_finite_value(value)
            ):
                values_by_cell[feature, object_id].add(value)
        valid_cells = {
            cell_key: min(values)
            for cell_key, values in values_by_cell.items()
            if len(values) == 1
        }
        features = {feature for feature, _ in valid_cells}
        columns = {
            f: [valid_cells.get((f, object_id)) for object_id in object_labels]
            for f in features
        }
        model = cls(object_labels.values(), columns)
        model.ids = list(object_labels)
        return model

    def part(self, mask) -> ReferenceModel:
        mask = np.array(mask, bool)
        labels = [label for label, is_included in zip(self.labels, mask) if is_included]
        return ReferenceModel(
            labels, {feature: values[mask] for feature, values in self.columns.items()}
        )

    def column(self, feature) -> np.ndarray:
        return self.columns.get(feature, np.full(self.n, np.nan))

    def _ranges(self, feature):
        stats = np.full((3, len(self.classes)), np.nan)
        values = self.column(feature)
        for class_index in range(len(self.classes)):
            class_values = values[(self.own == class_index) & ~np.isnan(values)]
            if len(class_values):
                stats[:, class_index] = (
                    class_values.min(),
                    class_values.max(),
                    statistics.mean(class_values.tolist()),
                )
        return stats

    def fits_of(self, feature, values) -> np.ndarray:
        lo, hi, _ = self.ranges(feature)
        values = values[:, None]
        return (lo <= values) & (values <= hi) | np.isnan(values)

    def fits(self, features) -> np.ndarray:
        fit_matrix = np.ones((self.n, len(self.classes)), bool)
        for feature in features:
            fit_matrix &= self.single_fits(feature)
        return fit_matrix

    def positives(self, features) -> int:
        return int((self.fits(features).sum(axis=1) == 1).sum())

    def dependency(self, features) -> float:
        return self.positives(features) / self.n if self.n else 0.0

    def information(self, features) -> float:
        distances = np.zeros((self.n, len(self.classes)))
        for feature in sorted(features):
            *_, centers = self.ranges(feature)
            distances += np.nan_to_num((self.column(feature)[:, None] - centers) ** 2)
        memberships = []
        for row in np.flatnonzero(self.fits(features).sum(axis=1) > 1):
            is_at_center = distances[row] == 0
            weights = is_at_center * 1.0 if is_at_center.any() else 1 / distances[row]
            memberships.append(weights[self.own[row]] / weights.sum())
        return math.fsum(memberships) / self.n if self.n else 0.0

    def redundant(self, selected, candidate, restarts=3, seed=42) -> set:
        best = set()
        for restart in range(1, restarts + 1):
            remaining = {*selected, candidate}
            for feature in sorted(
                remaining - {candidate},
                key=lambda f: md5(f"{seed}:{candidate}:{restart}:{f}"),
            ):
                if self.positives(remaining - {feature}) == self.positives(remaining):
                    remaining.remove(feature)
            if len(set(selected) - remaining) > len(best):
                best = set(selected) - remaining
        return best

    def duel(self, candidate, incumbent, selected=None, seed=42):
        """Return the candidate's score, the incumbent's score and the winning feature.

        Compare boundary information if ``selected`` is given, otherwise single-feature scores.
        """
        if selected is None:
            scores = [
                self.dependency([f]) + self.information([f])
                for f in (candidate, incumbent)
            ]
        else:
            combined = {*selected, candidate, incumbent}
            scores = [self.information(combined - {f}) for f in (incumbent, candidate)]
        if abs(scores[0] - scores[1]) <= 1e-12:
            candidate_wins = int(md5(f"{seed}:{candidate}:tie")[0], 16) < 8
        else:
            candidate_wins = scores[0] > scores[1]
        return *scores, candidate if candidate_wins else incumbent

    def settle(self, selected, candidate, restarts=3, seed=42):
        selected = set(selected) - {candidate}
        combined = selected | {candidate}
        if not selected or self.positives(combined) > self.positives(selected):
            return "add", combined
        redundant = self.redundant(selected, candidate, restarts, seed)
        if len(redundant) != 1:
            return (
                ("replace_many", combined - redundant)
                if redundant
                else ("discard", selected)
            )
        is_saturated = self.positives(combined) == self.n
        *_, winner = self.duel(
            candidate, min(redundant), None if is_saturated else selected, seed
        )
        action = "duel_saturated" if is_saturated else "duel_boundary"
        return action, combined - redundant if winner == candidate else selected

    def select(self, order=None, restarts=3, seed=42):
        """Return the selected features, their dependency and the trace."""
        selected, dependency, trace = set(), 0.0, []
        for feature in self.features if order is None else order:
            threshold = dependency / len(selected) if selected else 0.0
            relevance = self.dependency([feature])
            action, updated = "irrelevant", selected
            if relevance > threshold:
                action, updated = self.settle(selected, feature, restarts, seed)
                dependency = self.dependency(updated)
            removed = format_ids(selected - updated)
            selected = updated
            is_selected = feature in selected
            size = len(selected)
            trace.append(
                (
                    feature,
                    relevance,
                    threshold,
                    action,
                    is_selected,
                    removed,
                    dependency,
                    size,
                )
            )
        return selected, dependency, trace

    def selected_rows(self) -> list[tuple]:
        selected, dependency, _ = self.select()
        return [
            (feature, self.dependency([feature]), dependency)
            for feature in sorted(selected)
        ]

    def predict(self, features, columns, n_rows, standardise, prefer_fitting):
        """Return (n_fit, predicted) per row. ``columns`` has the format of ``self.columns``."""
        distances = np.zeros((n_rows, len(self.classes)))
        fits = np.ones(distances.shape, bool)
        for feature in sorted(features):
            fits &= self.fits_of(feature, columns[feature])
            train_values = self.column(feature)[~np.isnan(self.column(feature))]
            if not standardise or len(set(train_values)) > 1:
                squared_diffs = np.nan_to_num(
                    (columns[feature][:, None] - self.ranges(feature)[2]) ** 2
                )
                distances += squared_diffs / (
                    train_values.var() if standardise else 1.0
                )
        results = []
        for fit, distance in zip(fits, distances):
            ranked = sorted(zip(~fit & prefer_fitting, distance, self.classes))
            results.append((int(fit.sum()), ranked[0][2] if ranked else None))
        return results
