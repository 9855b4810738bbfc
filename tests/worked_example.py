"""Hand-checkable test dataset (12 objects, 12 features) that covers every selection action."""

from __future__ import annotations

from datetime import datetime

from boxsieve.frames import create_local_df
from boxsieve.sources.long import CELL_SCHEMA, LongDataset
from boxsieve.sources.wide import WideDataset, from_columns
from tests.model import ReferenceModel

LABELS = [0, 0, 0, 0, 1, 1, 1, 1, 2, 2, 2, 2]
COLUMNS = {
    1: [6, 2, 6, 2, 2, 5, 6, 3, 3, 6, 5, 5],
    2: [6, 3, 4, 4, 9, 9, 6, 9, 6, 7, 3, 4],
    3: [6, 3, 4, 4, 9, 9, 6, 9, 6, 7, 3, 5],
    4: [2, 2, 4, 1, 4, 5, 4, 6, 5, 5, 3, 4],
    5: [4, 2, 4, 1, 4, 8, 4, 6, 5, 5, 3, 4],
    6: [4, 2, 4, 1, 7, 6, 4, 6, 5, 5, 3, 4],
    7: [2, 0, 4, 1, 4, 5, 4, 6, 5, 5, 3, 4],
    8: [2, 2, 4, 1, 7, 6, 4, 6, 5, 5, 3, 4],
    9: [2, 2, 0, 0, 2, 5, 4, 3, 9, 7, 6, 9],
    10: [1, 2, 0, 0, 2, 5, 4, 6, 9, 7, 6, 9],
    11: [2, 2, 0, 2, 2, 5, 4, 3, 9, 7, 6, 9],
    12: [2, 2, 0, 2, 2, 5, 4, 3, 9, 7, 6, 9],
}

# One row per incoming feature: positive region size for that feature alone, action, kept flag,
# evicted features, then the positive region size and number of selected features after the step.
_STEPS = [
    (0, "irrelevant", False, "", 0, 0),
    (3, "add", True, "", 3, 1),
    (3, "irrelevant", False, "", 3, 1),
    (4, "add", True, "", 6, 2),
    (4, "discard", False, "", 6, 2),
    (5, "duel_boundary", False, "", 6, 2),
    (4, "duel_boundary", True, "4", 6, 2),
    (6, "replace_many", True, "2,7", 6, 1),
    (9, "add", True, "", 12, 2),
    (8, "duel_saturated", False, "", 12, 2),
    (8, "duel_saturated", True, "9", 12, 2),
    (8, "duel_saturated", False, "", 12, 2),
]
_THRESHOLDS = [0.0] * 2 + [0.25] * 6 + [0.5] * 4
EXPECTED_TRACE = [
    (
        feature,
        feature_positives / 12,
        threshold,
        action,
        kept,
        evicted,
        positives_after / 12,
        size,
    )
    for feature, threshold, (
        feature_positives,
        action,
        kept,
        evicted,
        positives_after,
        size,
    ) in zip(COLUMNS, _THRESHOLDS, _STEPS)
]

MODEL = ReferenceModel(LABELS, COLUMNS)
OBJECTS = list(enumerate(LABELS, start=1))


def make_cell_rows(features=COLUMNS) -> list[tuple]:
    """Return long-format rows, with features 1-4, 5-8 and 9-12 timestamped on consecutive days."""
    return [
        (
            object_id,
            feature,
            float(value),
            label,
            datetime(2024, 5, (feature + 3) // 4, object_id),
        )
        for feature in features
        for (object_id, label), value in zip(OBJECTS, COLUMNS[feature])
    ]


def objects(spark):
    return create_local_df(spark, OBJECTS, "object_id bigint, label int")


def as_long(spark, features=COLUMNS, extra_rows=()) -> LongDataset:
    cells_df = create_local_df(
        spark, [*make_cell_rows(features), *extra_rows], CELL_SCHEMA
    )
    return LongDataset(objects(spark), cells_df)


def as_wide(spark, labels=LABELS, columns=COLUMNS, label_type="int") -> WideDataset:
    feature_cols = [f"column {feature}" for feature in columns]
    schema = f"key bigint, kind {label_type}, " + ", ".join(
        f"`{name}` double" for name in feature_cols
    )
    rows = zip(range(1, len(labels) + 1), labels, *columns.values())
    return from_columns(
        create_local_df(spark, rows, schema), "key", "kind", feature_cols
    )


def write_folders(root, features=COLUMNS) -> None:
    """Write the class label directory and one directory per feature, each with two part files."""
    files = {"class/part-0": [f"{key},{label}" for key, label in OBJECTS]}
    for feature in features:
        lines = [
            f"{key},{value},{label}"
            for key, _, value, label, _ in make_cell_rows([feature])
        ]
        files |= {f"{feature}/part-0": lines[:5], f"{feature}/part-1": lines[5:]}
    for relative_path, lines in files.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_text("\n".join(lines) + "\n")
