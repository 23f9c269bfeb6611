"""Small random synthetic tables, sampled from few values so that ties, duplicates and nulls often coincide."""

import math
import random
from datetime import date
from pathlib import Path

from purser.schemas import MAIN_MODEL, PASSENGER_FEEDS
from tests.support import NAN, timestamp_at, write_table

IDS = [None, "", "0", "1", "01", "1 ", "2", "3", "4", "5", "6", "7", "é"]
NUMBERS = [
    None,
    NAN,
    0.0,
    -0.0,
    0.5,
    -2.5,
    9.5,
    13.0,
    13.0,
    99.9,
    100.0,
    1e15,
    math.inf,
    -math.inf,
]
CODES = [None, "", "missing", "1", "2", "10", "female", " H", "𝔸", "～", "it's"]
NAMES = [
    None,
    "",
    "Vor, Mr. A",
    "Vor, Mrs. B (C D)",
    "é. (x-y) ( )",
    "a.b.",
    '"Q" ((in) out)',
]
FIELDS = [
    "",
    '""',
    "1",
    "2",
    '"3"',
    "-0",
    "12.5",
    "NaN",
    "female",
    '"a,""b"""',
    "Dr. X (Y)",
    " ",
    "1.",
    '"',
]
LABELS = [None, 0, 0, 1, 1, -1, 9]
CLASSES = [None, NAN, 0.0, 0.0, -0.0, 1.0, 1.0, 1.0, 0.5]
SCORES = [NAN, 0.0, 0.5, 0.5, 0.67, 0.8, 1.0]
MODELS = [MAIN_MODEL, "Survival_Main", "", "b ", "o'b"]
STAGES = [
    "Production",
    "Production",
    "Archived",
    "Archived",
    "None",
    "Staging",
    "production",
]
METRICS = ["f1_testing"] * 4 + [
    "F1_TESTING",
    "f1_training",
    "precision_testing",
    "recall_testing",
]
RUNS = [f"run {i}" for i in range(40)]
STATUSES = ["FINISHED"] * 5 + ["finished", "FAILED"]
SETTINGS = [
    None,
    {"n_estimators": 5},
    {"n_estimators": 5, "max_depth": 2},
    {"n_estimators": 9, "max_depth": 2},
]
SIDES = ["training", "testing", "testing", "Testing"]
THRESHOLDS = [0.0, 1.0, 13.0]
DAYS = [date(2025, 6, day) for day in (2, 3, 5, 10, 11)]
TIMESTAMPS = [
    timestamp_at(day * 24 * 60 + minute)
    for day in (-3, 0, 1, 8)
    for minute in (0, 35 / 60, 15)
]


class _RandomDataGenerator(random.Random):
    def rows(self, n_rows: int, *choices) -> list[tuple]:
        return [tuple(map(self.choice, choices)) for _ in range(n_rows)]

    def line(self, n_fields: int) -> str:
        n_fields += self.random() < 0.1
        fields = [
            self.choice(FIELDS[:7] if self.random() < 0.7 else FIELDS)
            for _ in range(n_fields)
        ]
        return ",".join(fields) if self.random() < 0.95 else ""

    def file(self, file_id: int) -> list[tuple]:
        feed = self.choice(PASSENGER_FEEDS)
        landed_at = self.choice(TIMESTAMPS)
        feed_name = feed.name if self.random() < 0.9 else "unknown"
        records = [
            self.line(len(feed.columns)) for _ in range(self.choice([0, 0, 3, 9]))
        ]
        lines = [self.choice([feed.header, feed.header, ""]), *records]
        return [
            (file_id, line_no, feed_name, landed_at, text)
            for line_no, text in enumerate(lines, 1)
        ]

    def tree(self, tree_no: int, node_no: int = 1) -> list[dict]:
        node_key = {"tree_no": tree_no, "node_no": node_no}
        if node_no >= 8 or self.random() < 0.2:
            return [{**node_key, "leaf_value": self.randint(-3, 3) / 4}]
        if self.random() < 0.5:
            split = {
                "feature": self.choice(["sex", "pclass", "name_prefix"]),
                "category": self.choice(CODES[1:]),
            }
        else:
            split = {
                "feature": self.choice(["age", "fare_rounded", "name_multiple"]),
                "threshold": self.choice(THRESHOLDS),
            }
        return [
            *self.tree(tree_no, 2 * node_no + 1),
            {**node_key, **split},
            *self.tree(tree_no, 2 * node_no),
        ]

    def run(self, run_id: str) -> tuple:
        (metadata,) = self.rows(
            1, ["/a", "/A"], [None, *MODELS], STATUSES, TIMESTAMPS[:3]
        )
        return (
            run_id,
            *metadata,
            None,
            run_id,
            self.choice([None, True, False]),
            self.choice(SETTINGS),
        )

    def artifact(self, run_id: str) -> tuple:
        nodes = [node for tree_no in (2, 1, 3) for node in self.tree(tree_no)]
        return run_id, self.choice(THRESHOLDS), self.choice(THRESHOLDS), nodes


def write_edge_case_tables(folder: Path, seed: int) -> None:
    rng = _RandomDataGenerator(seed)
    versions = {
        key: rng.choice([None, *RUNS[:20]]) for key in rng.rows(30, MODELS, range(1, 9))
    }
    transitions = rng.rows(26, STAGES, [None, "", "note"], TIMESTAMPS)
    events = dict(zip(rng.rows(26, MODELS, range(1, 7), range(5)), transitions))
    # Scoring requires the main model to have a Production version with an artifact.
    versions[MAIN_MODEL, 7], events[MAIN_MODEL, 7, 2] = RUNS[0], (
        "Production",
        None,
        TIMESTAMPS[7],
    )
    log_rows = rng.rows(
        300, MODELS[:3], [1, 2, 7], DAYS, [1, 2, 2], IDS[:6], CLASSES, TIMESTAMPS
    )
    tables = {
        "passenger_tickets": rng.rows(
            30, IDS, NAMES, NUMBERS, CODES, CODES, CODES, CODES
        ),
        "passenger_demographics": rng.rows(14, IDS, NAMES, CODES, NUMBERS, CODES),
        "passenger_outcomes": rng.rows(20, IDS, LABELS),
        "csv_lines": [
            line for file_id in rng.sample(range(100), 20) for line in rng.file(file_id)
        ],
        "training_runs": [rng.run(run_id) for run_id in rng.sample(RUNS, 34)],
        "run_metrics": rng.rows(150, RUNS, METRICS, SCORES, TIMESTAMPS[:3]),
        "run_predictions": rng.rows(300, RUNS[15:], IDS, SIDES, LABELS, CLASSES),
        "model_versions": [
            (*key, run_id, "uri", TIMESTAMPS[0]) for key, run_id in versions.items()
        ],
        "stage_events": [
            (*key, *event)
            for key, event in events.items()
            for _ in range(rng.choice([1, 1, 2]))
        ],
        "model_artifacts": [rng.artifact(run_id) for run_id in RUNS[:17]],
        "prediction_log": log_rows + log_rows[:30],
    }
    for table, rows in tables.items():
        write_table(folder, table, rows)
