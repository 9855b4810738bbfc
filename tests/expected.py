"""Expected query results for a dataset, computed with DuckDB or the brute-force reference model."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cached_property
from itertools import combinations, product

import duckdb
import numpy as np

from boxsieve.queries.sql import prepend_sql_parts
from boxsieve.queries.tables import MATRIX_COLUMNS, SCHEMAS
from tests.model import ReferenceModel, format_ids, md5


def collect_rows(df) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows_equal(actual, expected) -> None:
    """Assert that a DataFrame or rows match ``expected``, ignoring order and floating-point error."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    actual = sorted(
        collect_rows(actual) if hasattr(actual, "toArrow") else actual, key=sort_key
    )
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected), f"{actual[:5]} != {expected[:5]}"
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(
                    a, b, rel_tol=1e-9, abs_tol=1e-12
                ), f"{actual_row} != {expected_row}"
            else:
                assert a == b, f"{actual_row} != {expected_row}"


class ReferenceTables:
    """The standard tables in one directory, exposed as DuckDB views and reference models."""

    def __init__(self, data_dir):
        self.folder = str(data_dir)
        self._db = duckdb.connect()
        for name in SCHEMAS:
            self._db.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)

    def sql(self, statement: str) -> list[tuple]:
        return self._db.sql(statement).fetchall()

    @cached_property
    def long(self) -> ReferenceModel:
        cells = self.sql(
            "SELECT object_id, feature_id, value, label FROM feature_cells"
        )
        return ReferenceModel.from_long(
            self.sql("SELECT object_id, label FROM object_labels"), cells
        )

    @cached_property
    def text_folders(self) -> ReferenceModel:
        query_template = "-- uses: parsed_lines\nSELECT {} FROM parsed_lines WHERE verdict = 'good' AND {}"
        labels_query = query_template.format("object_id, label", "kind = 'class'")
        cells_query = query_template.format(
            "object_id, feature_id, value, label", "kind = 'feature'"
        )
        return ReferenceModel.from_long(
            self.sql(prepend_sql_parts(labels_query)),
            self.sql(prepend_sql_parts(cells_query)),
        )

    @cached_property
    def subsets(self) -> dict[str, set]:
        rows = self.sql(
            "SELECT subset_name, list(feature_id) FROM feature_subsets GROUP BY ALL"
        )
        return {name: set(feature_ids) for name, feature_ids in rows}

    @cached_property
    def trials(self) -> list[tuple]:
        rows = self.sql(
            "SELECT trial_id, subset_name, candidate_id, incumbent_id FROM swap_trials"
        )
        return [
            (trial_id, self.subsets.get(name, set()), candidate, incumbent)
            for trial_id, name, candidate, incumbent in rows
        ]

    @cached_property
    def matrix(self) -> ReferenceModel:
        return self.matrix_rows("label IS NOT NULL")

    def matrix_rows(self, condition: str) -> ReferenceModel:
        columns = ", ".join(["row_id", "site_id", "label", *MATRIX_COLUMNS])
        rows = self.sql(f"SELECT {columns} FROM decision_matrix WHERE {condition}")
        values = {
            feature: [row[2 + feature] for row in rows] for feature in range(1, 17)
        }
        model = ReferenceModel([row[2] for row in rows], values)
        model.ids, model.sites = [row[0] for row in rows], [row[1] for row in rows]
        return model

    @cached_property
    def vectors(self) -> ReferenceModel:
        return self.arrays("object_vectors", "features")

    def arrays(self, table: str, column: str) -> ReferenceModel:
        all_rows = self.sql(f"SELECT #1, label, coalesce({column}, []) FROM {table}")
        rows = [row for row in all_rows if row[1] is not None]
        n_features = max((len(array) for *_, array in rows), default=0)
        columns = {
            f: [_element_at(array, f) for *_, array in rows]
            for f in range(1, n_features + 1)
        }
        model = ReferenceModel([label for _, label, _ in rows], columns)
        model.ids = [object_id for object_id, *_ in rows]
        return model

    @cached_property
    def assay(self) -> ReferenceModel:
        samples = dict(
            self.sql("SELECT * FROM assay_samples WHERE diagnosis IS NOT NULL")
        )
        probes = self.sql("SELECT probe_id, coalesce(readings, []) FROM assay_probes")
        columns = {
            probe: [_element_at(array, sample_no) for sample_no in samples]
            for probe, array in probes
        }
        return ReferenceModel(samples.values(), columns)

    @cached_property
    def sparse(self) -> ReferenceModel:
        query = "-- uses: sparse_objects\nSELECT label, indices, numbers FROM sparse_objects"
        rows = self.sql(prepend_sql_parts(query))
        columns = defaultdict(lambda: [0.0] * len(rows))
        for row_index, (_, indices, values) in enumerate(rows):
            for feature, value in zip(indices, values):
                columns[feature][row_index] = value
        return ReferenceModel([label for label, *_ in rows], columns)


def _element_at(array: list, position: int):
    return array[position - 1] if 1 <= position <= len(array) else None


class BruteForce:
    """Reference implementations of the exact queries that cannot be expressed in SQL.

    Each method is named after the query it implements.
    """

    def __init__(self, tables: ReferenceTables):
        self.tables = tables

    def select_features(self):
        return self.tables.long.selected_rows()

    def selected_features(self):
        return [row[:1] for row in self.select_features()]

    def decision_trace(self):
        return self.tables.long.select()[2]

    def selection_report(self):
        model = self.tables.long
        _, dependency, trace = model.select()
        valid_cells = {
            (object_id, feature, value, label)
            for feature, column in model.columns.items()
            for object_id, value, label in zip(model.ids, column.tolist(), model.labels)
            if not math.isnan(value)
        }
        rows = self.tables.sql(
            "SELECT object_id, feature_id, value, label FROM feature_cells"
        )
        n_valid = sum(row in valid_cells for row in rows)
        counts = (
            len(rows),
            len(valid_cells),
            n_valid - len(valid_cells),
            len(rows) - n_valid,
            len(trace),
        )
        n_irrelevant = sum(row[3] == "irrelevant" for row in trace)
        yield model.n, *counts, n_irrelevant, len(self.select_features()), dependency

    def probe_decision_trace(self):
        model = self.tables.assay
        trace_by_probe = {row[0]: row for row in model.select()[2]}
        dependency = 0.0
        n_selected = 0
        for probe in sorted(model.columns):
            threshold = dependency / max(n_selected, 1)
            default_row = (
                probe,
                0.0,
                threshold,
                "irrelevant",
                False,
                "",
                dependency,
                n_selected,
            )
            row = trace_by_probe.get(probe, default_row)
            *_, dependency, n_selected = row
            yield row

    def probe_permutation_test(self):
        model = self.tables.assay
        sample_rows = self.tables.sql(
            "SELECT sample_no FROM assay_samples WHERE diagnosis IS NOT NULL"
        )
        true_classes = {
            sample_no: class_index
            for (sample_no,), class_index in zip(sample_rows, model.own)
        }
        values = np.array([model.columns[probe] for probe in model.features])

        def count_positives(class_by_sample):
            class_indices = np.array(
                [class_by_sample[sample_no] for sample_no in true_classes]
            )
            n_matches = 0
            for class_index in range(len(model.classes)):
                class_values = values[:, class_indices == class_index]
                lo, hi = (
                    ufunc.reduce(class_values, axis=1)[:, None]
                    for ufunc in (np.fmin, np.fmax)
                )
                n_matches += (lo <= values) & (values <= hi) | np.isnan(values)
            return (n_matches == 1).sum(axis=1)

        if model.features:
            ordered_classes = [
                true_classes[sample_no] for sample_no in sorted(true_classes)
            ]
            permutations = (
                sorted(true_classes, key=lambda sample_no: md5(f"42:{r}:{sample_no}"))
                for r in range(1, 101)
            )
            permuted_counts = np.array(
                [
                    count_positives(dict(zip(order, ordered_classes)))
                    for order in permutations
                ]
            )
            observed_counts = count_positives(true_classes)
            for probe, count, null_distribution in zip(
                model.features, observed_counts.tolist(), permuted_counts.T
            ):
                fdr = (permuted_counts >= count).sum() / (
                    100 * (observed_counts >= count).sum()
                )
                yield probe, count, float(
                    1 + (null_distribution >= count).sum()
                ) / 101, min(1.0, float(fdr))

    def site_drift_check(self):
        matrix = self.tables.matrix
        selected = matrix.select()[0]
        for site in set(matrix.sites) - {None}:
            site_mask = np.array([row_site == site for row_site in matrix.sites])
            test, train = matrix.part(site_mask), matrix.part(~site_mask)
            matches = np.ones((test.n, len(train.classes)), bool)
            for feature in selected:
                matches &= train.fits_of(feature, test.columns[feature])
            matched_classes = (
                {c for c, is_match in zip(train.classes, row) if is_match}
                for row in matches
            )
            outcomes = Counter(
                (label in classes, bool(classes - {label}))
                for label, classes in zip(test.labels, matched_classes)
            )
            counts = (
                outcomes[True, False],
                outcomes[True, True],
                outcomes[False, True],
                outcomes[False, False],
            )
            yield site, test.n, *counts, sum(counts[2:]) / test.n

    def select_from_matrix(self):
        return self.tables.matrix.selected_rows()

    def select_from_vectors(self):
        return self.tables.vectors.selected_rows()

    def select_embedding_dimensions(self):
        return self.tables.arrays("embeddings", "embedding").selected_rows()

    def select_from_sparse(self):
        return self.tables.sparse.selected_rows()

    def select_from_probes(self):
        return self.tables.assay.selected_rows()

    def update_selection(self):
        model = self.tables.long
        last_arrival_query = (
            "SELECT feature_id, max(arrived_at)::DATE FROM feature_cells GROUP BY 1"
        )
        arrival_dates = dict(self.tables.sql(last_arrival_query))
        arrival_order = sorted(model.features, key=arrival_dates.get)
        for day, n_new in Counter(map(arrival_dates.get, arrival_order)).items():
            selected, dependency, _ = model.select(
                [f for f in arrival_order if arrival_dates[f] <= day]
            )
            yield day, n_new, format_ids(selected), dependency, dependency / max(
                len(selected), 1
            )

    def select_generated_features(self):
        matrix = self.tables.matrix
        columns = dict(matrix.columns)
        names = {f: f"f{f}" for f in matrix.columns}
        for feature, (i, j) in enumerate(combinations(range(1, 17), 2), start=17):
            columns[feature], names[feature] = columns[i] - columns[j], f"f{i}-f{j}"
        return [
            (f, names[f], *rest)
            for f, *rest in ReferenceModel(matrix.labels, columns).selected_rows()
        ]

    def select_per_site(self):
        matrix = self.tables.matrix
        for site in set(matrix.sites) - {None}:
            site_model = matrix.part([row_site == site for row_site in matrix.sites])
            selected, dependency, _ = site_model.select()
            yield site, site_model.n, len(site_model.classes), format_ids(
                selected
            ), dependency

    def select_one_vs_rest(self):
        matrix = self.tables.matrix
        for label, class_size in Counter(matrix.labels).items():
            binary_model = ReferenceModel(
                [row_label == label for row_label in matrix.labels], matrix.columns
            )
            selected, dependency, _ = binary_model.select()
            yield label, class_size, format_ids(selected), dependency

    def select_on_sample(self):
        model, sampled_ids = self.tables.long, set()
        for label in model.classes:
            ids = [
                object_id
                for object_id, row_label in zip(model.ids, model.labels)
                if row_label == label
            ]
            sampled_ids.update(sorted(ids, key=md5)[: math.ceil(len(ids) / 10)])
        selected, dependency, _ = model.part(
            [object_id in sampled_ids for object_id in model.ids]
        ).select()
        full_dependency = model.dependency(selected) if selected else 0.0
        yield len(sampled_ids), format_ids(selected), dependency, full_dependency

    def write_reduced_dataset(self):
        selected = self.tables.matrix.select()[0]
        for model in self.tables.matrix, self.tables.matrix_rows("label IS NULL"):
            for feature in selected:
                for row_id, value, label in zip(
                    model.ids, model.columns[feature].tolist(), model.labels
                ):
                    yield row_id, feature, None if math.isnan(value) else value, label

    def redundant_subset(self):
        for trial_id, subset, candidate, _ in self.tables.trials:
            redundant = self.tables.long.redundant(subset, candidate)
            yield trial_id, format_ids(redundant), len(redundant)

    def duel_boundary(self):
        for trial_id, subset, candidate, incumbent in self.tables.trials:
            yield trial_id, *self.tables.long.duel(candidate, incumbent, subset)

    def duel_saturated(self):
        for trial_id, _, candidate, incumbent in self.tables.trials:
            yield trial_id, *self.tables.long.duel(candidate, incumbent)

    def eliminate_redundancy(self):
        for trial_id, subset, candidate, _ in self.tables.trials:
            action, retained = self.tables.long.settle(subset, candidate)
            yield trial_id, action, format_ids(retained), self.tables.long.dependency(
                retained
            )

    def core_features(self):
        model = self.tables.matrix
        all_features = set(range(1, 17))
        selected = model.select()[0]
        for feature in all_features:
            n_lost = model.positives(all_features) - model.positives(
                all_features - {feature}
            )
            yield feature, n_lost, n_lost / max(
                model.n, 1
            ), n_lost > 0, feature in selected

    def prune_subsets(self):
        model = self.tables.long
        for name, subset in self.tables.subsets.items():
            remaining = set(subset)
            for feature in sorted(subset, key=lambda f: (model.positives([f]), -f)):
                if model.positives(remaining - {feature}) == model.positives(remaining):
                    remaining.remove(feature)
            yield name, format_ids(remaining), len(
                subset - remaining
            ), model.dependency(remaining)

    def greedy_forward_selection(self):
        model, selected = self.tables.long, []
        for step in range(1, len(model.features) + 1):
            best = max(model.features, key=lambda f: model.positives([*selected, f]))
            if model.positives([*selected, best]) == model.positives(selected):
                return
            selected.append(best)
            yield best, step, model.positives(selected), model.dependency(selected)

    def arrival_order_study(self):
        model = self.tables.long
        for name, sort_key in {
            "forward": lambda f: f,
            "reverse": lambda f: -f,
            "weakest_first": lambda f: (model.positives([f]), f),
            "shuffled": md5,
        }.items():
            selected, dependency, trace = model.select(
                sorted(model.features, key=sort_key)
            )
            n_relevant = sum(row[3] != "irrelevant" for row in trace)
            yield name, format_ids(selected), len(selected), dependency, n_relevant

    def restart_seed_study(self):
        for restarts, seed in product((1, 3, 10), (1, 2, 42)):
            selected, dependency, trace = self.tables.long.select(
                restarts=restarts, seed=seed
            )
            n_evicted = sum(row[4] and row[0] not in selected for row in trace)
            yield restarts, seed, format_ids(selected), len(
                selected
            ), dependency, n_evicted

    def selection_stability(self):
        model = self.tables.vectors
        selected = model.select()[0]
        folds = np.array(model.ids) % 5
        fold_selections = [model.part(folds != fold).select()[0] for fold in range(5)]
        return [
            (f, sum(f in subset for subset in fold_selections), f in selected)
            for f in selected.union(*fold_selections)
        ]

    def class_confusion(self):
        model = self.tables.vectors
        matches = model.fits(model.select()[0])
        for class_index, label in enumerate(model.classes):
            class_matches = matches[model.own == class_index]
            for other_label, count in zip(
                model.classes, class_matches.sum(axis=0).tolist()
            ):
                if count and other_label != label:
                    yield label, other_label, count, count / len(class_matches)

    def class_rules(self):
        model = self.tables.vectors
        selected = sorted(model.select()[0])
        for class_index, label in enumerate(model.classes):
            covered, class_size = np.ones(model.n, bool), model.labels.count(label)
            yield label, 0, None, None, None, model.n, class_size / model.n
            for step in range(1, len(selected) + 1):
                coverage_masks = {
                    f: covered & model.single_fits(f)[:, class_index] for f in selected
                }
                n_covered, feature = min(
                    (int(mask.sum()), f) for f, mask in coverage_masks.items()
                )
                if n_covered == covered.sum():
                    break
                covered, bounds = (
                    coverage_masks[feature],
                    model.ranges(feature)[:2, class_index].tolist(),
                )
                bounds = [None if math.isnan(bound) else bound for bound in bounds]
                yield label, step, feature, *bounds, n_covered, class_size / n_covered

    def selection_correlations(self):
        model, ranks = self.tables.long, {}
        selected = model.select()[0]
        for feature in model.features:
            values = model.column(feature)
            below = values[:, None] > values
            equal = values[:, None] == values
            ranks[feature] = (
                below.sum(axis=1) + (equal.sum(axis=1) + 1) / 2 + 0 * values
            )
        for feature, other in product(model.features, selected):
            both_present = ~np.isnan(ranks[feature] + ranks[other])
            x = ranks[feature][both_present]
            y = ranks[other][both_present]
            has_variance = len(set(x)) > 1 and len(set(y)) > 1
            if feature != other:
                correlation = float(np.corrcoef(x, y)[0, 1]) if has_variance else None
                yield feature, other, feature in selected, len(x), correlation

    def nearest_center_validation(self):
        model = self.tables.matrix
        for fold in {row_id % 5 for row_id in model.ids}:
            held_out = np.array(model.ids) % 5 == fold
            train, test = model.part(~held_out), model.part(held_out)
            for name, features in ("all", range(1, 17)), (
                "selected",
                train.select()[0],
            ):
                predictions = train.predict(features, test.columns, test.n, True, False)
                n_correct = sum(
                    predicted == label
                    for (_, predicted), label in zip(predictions, test.labels)
                )
                yield fold, name, len(features), test.n, n_correct, n_correct / test.n
