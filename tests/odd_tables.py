"""Small versions of the standard tables, populated with dirty data and edge cases.

All data, including the malformed lines, is synthetic.
"""

from __future__ import annotations

import math
import random
import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from boxsieve.queries.tables import SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}
INVALID_VALUES = [None, math.nan, math.inf, -math.inf]
START_TIME = datetime(2024, 3, 30, 20)
FEATURES = [-3, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 2**40]

SUBSETS = {
    "current": [1, 2, 2, 5, 77],
    "Current": [3, 4],
    "it's \\ zoë": [-3, 0, 2**40],
    "never sent": [77, 78],
    "everything": FEATURES,
}
SWAP_TRIALS = [
    (1, "current", 3, 2),
    (2, "current", 2, 77),
    (3, "current", 78, 9),
    (4, "Current", 6, 3),
    (5, "everything", 4, 4),
    (6, "never sent", 79, 77),
    (7, "unlisted", 1, -3),
    (8, "it's \\ zoë", 7, 0),
]
MALFORMED_LINES = [
    "",
    " ",
    "id,value,class",
    "a",
    "a,",
    ",",
    ",1,0",
    ",,",
    "o1,,0",
    "o1,?,0",
    "o1,NaN,0",
    "o1,Infinity,0",
    "o1,1e999,0",
    "o1,1d,0",
    "o1,0x1p3,0",
    "o1,1 2,0",
    "o1,\t1,0",
    "o1,.,0",
    "o1,1e,0",
    "o1,٣,0",
    "o1,1,",
    "o1,1, 0",
    "o1,1,0 ",
    "o1,1,0.0",
    "o1,1,2147483648",
    "o1,1,٣",
    '"o1","1","0"',
    "o1;1;0",
    "x, +.5e+1 ,+007,extra,fields",
    "x,5.,-2147483648",
    " ,1e-999,-0",
    "y,1,0 " * 3000,
]
MALFORMED_SPARSE_LINES = [
    "",
    "  \t ",
    "# comment",
    "1",
    " \t+1\t",
    "3:1 4:1",
    "1 3:",
    "1 :3",
    "1 3",
    "1 3:1:2",
    "1 0:1",
    "1 -2:1",
    "1 3:1 03:2",
    "1 3:NaN",
    "1 3:1e999",
    "1 3:-1e999",
    "1.0 3:1",
    "2147483648 3:1",
    "1 2147483648:1",
    "1 3:1 # note",
    "1 3:1\n",
    "1 3:1\r",
    "1\t 9:0  +4:-.5\t2147483647:1 ",
    "1 50:-0.0",
    "1 " + " ".join(f"{index}:0" for index in range(100, 3100)),
]
# Labels that differ only in case or whitespace, and two that sort differently in UTF-8 and UTF-16.
NAMES = ["b", "B", "b ", "\U0001f600, \u00e9", "\uffef"]


def build_dirty_tables(n_classes: int = 70, seed: int = 7) -> dict[str, list[tuple]]:
    """Build all tables. Two use all ``n_classes``, which by default overflows one bitmask word."""
    generator = _DirtyTableGenerator(n_classes, seed)
    return build_tables_without_objects() | {
        "object_labels": generator.object_labels(),
        "feature_cells": generator.feature_cells(),
        "folder_lines": generator.folder_lines(),
        "decision_matrix": generator.decision_matrix(),
        "object_vectors": generator.vectors(range(-9, 240), n_classes),
        "embeddings": [
            (object_id, vector, label)
            for object_id, label, vector in generator.vectors(range(60), 4)
        ],
        "sparse_lines": generator.sparse_lines(),
        "assay_samples": generator.assay_samples(),
        "assay_probes": generator.assay_probes(),
    }


class _DirtyTableGenerator(random.Random):
    def __init__(self, n_classes: int, seed: int):
        super().__init__(seed)
        self.n_classes = n_classes
        self.few = min(n_classes, len(NAMES))
        self.objects = {
            2**33 + 3 * n if n % 2 else -n: n % n_classes for n in range(220)
        }

    def reading(self, class_index: int, feature: int) -> float | None:
        """Sample from a coarse grid, so that range bounds tie and values land on class centers."""
        if self.random() < 0.04:
            return self.choice(INVALID_VALUES)
        if feature % 7 == 0:
            return self.choice([0.0, -0.0])
        offset = random.Random(f"{class_index}:{feature // 2}").randrange(
            2 + feature % 13 * 3
        )
        return (offset + self.randrange(4)) / 4

    def ragged(self, values: list) -> list | None:
        variants = [values, None, [], values[:3], values + [1.0, None] * 10]
        return self.choices(variants, [20, 1, 1, 1, 1])[0]

    def object_labels(self) -> list[tuple]:
        labels = [
            (object_id, class_index - 5)
            for object_id, class_index in self.objects.items()
        ]
        dirty_rows = [
            (labels[9][0], None),
            (labels[10][0], 999),
            (None, -5),
            (7, None),
            (9, -5),
        ]
        return labels + labels[:9] + dirty_rows

    def feature_cells(self) -> list[tuple]:
        cells = [
            (9, 0, math.nan, -5, START_TIME),
            (0, 500, None, -5, START_TIME + timedelta(days=5)),
        ]
        for object_id, class_index in self.objects.items():
            values = {
                feature: self.reading(class_index, abs(feature)) for feature in FEATURES
            }
            values[4] = values[3]
            values[6] = None if values[5] is None else values[5] * 8
            if class_index == 1:
                del values[2]
            for i, (feature, value) in enumerate(values.items()):
                arrived_at = START_TIME + timedelta(
                    hours=i * 5, minutes=self.randrange(420)
                )
                resent_at = arrived_at + timedelta(
                    hours=self.choice([0, 30 * (feature == 1)])
                )
                cells.append((object_id, feature, value, class_index - 5, arrived_at))
                dirty_rows = [
                    (object_id, feature, value, class_index - 5, resent_at),
                    (object_id, feature, 99.0, class_index - 5, resent_at),
                    (object_id, feature, math.nan, class_index - 5, resent_at),
                    (object_id, feature, 99.0, self.choice([None, 500]), START_TIME),
                    (self.choice([None, 7, 11]), feature, 99.0, -5, resent_at),
                    (object_id, None, 99.0, class_index - 5, resent_at),
                ]
                cells += [row for row in dirty_rows if self.random() < 0.01]
        self.shuffle(cells)
        return cells

    def folder_lines(self) -> list[tuple]:
        ids = [
            "01",
            "1",
            " 1",
            "A",
            "a",
            "\u00e9",
            "e\u0301",
            *(f"o{n}" for n in range(40)),
        ]
        class_by_id = {object_id: i % self.few for i, object_id in enumerate(ids)}
        files = {
            ("class", "part-0"): [
                f"{object_id},{class_index - 1:+d}"
                for object_id, class_index in class_by_id.items()
            ],
            ("class", "more labels%20.txt"): ["o5,30", "o6,?", *MALFORMED_LINES[:6]],
            ("class", "_tmp"): ["o7,30"],
            ("10", "broken"): MALFORMED_LINES,
            ("10", ".hidden"): ["o8,5,0"],
            ("10", "_a=b"): ["o8,5,0"],
        }
        for folder in (
            "1",
            "2",
            "9",
            "10",
            "11",
            "12" * 9,
            "1" * 19,
            "05",
            "0",
            "5_old",
            "Class",
        ):
            feature = int(folder[:2]) if folder.isdigit() else 3
            lines = (
                f"{object_id},{self.reading(class_index, feature)},{class_index - 1}"
                for object_id, class_index in class_by_id.items()
            )
            files[folder, "part-0"] = list(lines)
        files["2", "part-1"] = [*files["2", "part-0"][:4], "01,77,-1"]
        return [
            (*path, *line)
            for path, lines in files.items()
            for line in enumerate(lines, 1)
        ]

    def decision_matrix(self) -> list[tuple]:
        rows = []
        for row_id in range(-20, 130):
            class_index = self.randrange(self.few)
            values = [self.reading(class_index, feature) for feature in range(1, 17)]
            for i in 0, 5, 6, 12:
                values[i] = None if values[i] in INVALID_VALUES else int(values[i] * 4)
            if class_index == 0:
                values[0] = None
            site = self.choice([None, 1, 1, 1, 2, -5, 100 + row_id % 9])
            rows.append(
                (row_id, site, None if row_id % 7 == 0 else NAMES[class_index], *values)
            )
        rows += [(200, 3, None, *[None] * 16), (201, 4, NAMES[0], *[None] * 16)]
        return rows + [(300 + i, *rows[1][1:]) for i in range(20)]

    def vectors(self, object_ids: range, n_classes: int) -> list[tuple]:
        rows = []
        for object_id in object_ids:
            class_index = object_id % min(n_classes, self.n_classes)
            values = [self.reading(class_index, feature) for feature in range(1, 11)]
            rows.append(
                (
                    object_id,
                    None if object_id % 11 == 0 else class_index - 3,
                    self.ragged(values),
                )
            )
        return rows

    def sparse_lines(self) -> list[tuple]:
        lines = []
        for line_number in range(80):
            class_index = line_number % min(self.n_classes, 3)
            indices = self.sample(range(1, 14), 4)
            pairs = [
                f"{i}:{(i % 3 == class_index) * 2 + self.randrange(-1, 3)}"
                for i in indices
            ]
            # Only the first class omits index 20, so its implicit zeros are in the positive region.
            lines.append(
                " ".join(
                    [
                        ["1", "-1", "+2"][class_index],
                        *pairs,
                        *["20:1"] * (class_index > 0),
                    ]
                )
            )
        return list(enumerate(lines + lines[:3] + MALFORMED_SPARSE_LINES))

    def assay_samples(self) -> list[tuple]:
        return [
            (n, None if n == 7 else NAMES[n % self.few])
            for n in [*range(1, 25), 41, 0, -2]
        ]

    def assay_probes(self) -> list[tuple]:
        rows = []
        for probe_id in self.sample(range(-50, 5000), 150):
            feature = self.randrange(1, 200)
            readings = self.ragged(
                [self.reading(n % self.few, feature) for n in range(1, 25)]
            )
            name = self.choice([None, "p", "q" * 5000])
            arrived_at = START_TIME + timedelta(hours=self.randrange(40))
            rows += [(probe_id, name, arrived_at, readings)] * self.choice([1, 1, 3])
        return rows


def build_tables_without_objects() -> dict[str, list[tuple]]:
    """Build all tables with no rows, except for ``feature_subsets`` and ``swap_trials``."""
    subset_rows = [
        (name, feature) for name, features in SUBSETS.items() for feature in features
    ]
    return {name: [] for name in SCHEMAS} | {
        "feature_subsets": subset_rows,
        "swap_trials": SWAP_TRIALS,
    }


def write(tables: dict[str, list[tuple]], output_dir: Path) -> Path:
    for name, rows in tables.items():
        fields = re.findall(r"(\w+) ([\w<>]+)", SCHEMAS[name])
        schema = pa.schema((column, ARROW_TYPES[dtype]) for column, dtype in fields)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return output_dir
