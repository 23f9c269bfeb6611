import math
import random
from datetime import date
from itertools import combinations, product

import pandas as pd
import pytest
from pyspark.sql.functions import col

from purser.operators import scoring
from purser.operators.diagnostics import explain_predictions, permutation_importance
from purser.operators.model import Node, TreeModel, margin_at_position, margins
from purser.operators.scoring import score, score_with_udf
from purser.plans.history import (
    ScoringHistory,
    compact_log,
    days_between,
    upsert_latest_predictions,
)
from purser.plans.scoring import load_production, score_all_models, score_production
from purser.plans.training import TrainingJob, release_python_model
from purser.queries import scoring as scoring_queries
from purser.queries.features_sql import FEATURE_ROWS
from purser.schemas import FEATURE_TABLE, MAIN_MODEL, PREDICTIONS_TABLE, Roles
from purser.sources.datasets import Dataset
from purser.sources.registry import Registry
from purser.sources.warehouse import Warehouse
from tests.support import (
    NAN,
    assert_same_rows,
    timestamp_at,
    make_constant_model,
    create_df,
    to_sorted_rows,
    run_sql,
    create_snapshot_registry,
    stop_at,
    reference_margin,
)

ROLES = Roles(
    "id", "label", categorical=("port", "idle"), numeric=("age",), binary=("flag",)
)
SCHEMA = "id int, port string, idle string, age double, flag string, label int"
EDGE_CASE_ROWS = [
    {"id": i, "port": port, "idle": "x", "age": age, "flag": flag, "label": i % 2}
    for i, (port, age, flag) in enumerate(
        product(
            ["H", "h", "", "missing", None],
            [None, NAN, -math.inf, 12.0, 13.0, math.inf],
            ["0", "1", None],
        )
    )
]
MINUTES_PER_DAY = 24 * 60


def make_random_model(seed: int, fill: float) -> TreeModel:
    rng = random.Random(seed)
    splits = [Node("port", category) for category in ("H", "", "missing")]
    splits += [Node("age", threshold=13.0), Node("flag", threshold=0.5)]

    def build_tree(node_no: int) -> dict[int, Node]:
        if node_no >= 16 or (node_no > 1 and rng.random() < 0.3):
            return {node_no: Node(leaf_value=rng.randint(-4, 4) / 4)}
        return (
            {node_no: rng.choice(splits)}
            | build_tree(2 * node_no)
            | build_tree(2 * node_no + 1)
        )

    return TreeModel({tree_no: build_tree(1) for tree_no in range(1, 6)}, {"age": fill})


def test_margin_at_position_selects_model_per_row(spark):
    unused_model = make_random_model(3, fill=0.0)
    models = [
        make_random_model(1, fill=5.0),
        TreeModel({1: {1: Node(leaf_value=0.5)}}, {}),
        make_random_model(2, 13.0),
        unused_model,
    ]
    position = col("id") % 3
    pairs = (
        create_df(spark, SCHEMA, EDGE_CASE_ROWS)
        .select(margin_at_position(models, position), margins(models)[position])
        .collect()
    )
    assert all(actual == expected for actual, expected in pairs) and len(set(pairs)) > 3


def test_margins_match_reference_tree_traversal(spark):
    models = [
        make_random_model(1, fill=5.0),
        make_random_model(2, fill=13.0),
        TreeModel({1: {1: Node(leaf_value=0.0)}}, {}),
    ]
    df = create_df(spark, SCHEMA, EDGE_CASE_ROWS)
    final_df = df.select("id", margins(models))
    assert_same_rows(
        final_df,
        [
            (row["id"], [reference_margin(model, row) for model in models])
            for row in EDGE_CASE_ROWS
        ],
    )
    stages = [models[0].first_trees(n_trees) for n_trees in range(1, 6)]
    staged_df = df.select("id", margins(models[:1], running=True))
    assert_same_rows(
        staged_df,
        [
            (row["id"], [reference_margin(stage, row) for stage in stages])
            for row in EDGE_CASE_ROWS
        ],
    )
    assert set(
        to_sorted_rows(score(models[2], df.drop("label"), ROLES).select("predictions"))
    ) == {(0.0,)}


def test_rejects_model_that_splits_on_label(spark):
    leaky_model = TreeModel(
        {
            1: {
                1: Node("label", None, 1.0),
                2: Node(leaf_value=-1.0),
                3: Node(leaf_value=1.0),
            }
        },
        {},
    )
    with pytest.raises(ValueError, match="label"):
        score(leaky_model, create_df(spark, SCHEMA, EDGE_CASE_ROWS), ROLES)


def test_python_model_receives_only_feature_columns_with_nulls_preserved(spark):
    def load_model():
        def count_nulls(inputs: pd.DataFrame):
            assert list(inputs.columns) == ["port", "idle", "age", "flag"]
            return inputs.isna().sum(axis=1)

        return count_nulls

    expected = [
        (*row.values(), float(list(row.values()).count(None))) for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        score_with_udf(create_df(spark, SCHEMA, EDGE_CASE_ROWS), load_model, ROLES),
        expected,
    )


def test_permutation_importance_matches_mean_over_all_permutations(spark):
    model = make_random_model(4, fill=20.0)
    rows = [
        {**row, "label": int(reference_margin(model, row) > 0)}
        for row in EDGE_CASE_ROWS
    ]
    # One feature combination accounts for a third of the rows, and one extra row has no valid label.
    skewed_rows = rows * 40 + rows[:1] * 1800
    weights = [40 + 1800] + [40] * (len(rows) - 1)
    report = permutation_importance(
        model, create_df(spark, SCHEMA, [*skewed_rows, {"id": 0, "label": 9}]), ROLES
    ).collect()
    assert [row.feature for row in report] == list(ROLES.inputs)
    for row in report:
        n_correct = sum(
            weight
            * donor_weight
            * (
                (reference_margin(model, {**base, row.feature: donor[row.feature]}) > 0)
                == base["label"]
            )
            for (base, weight), (donor, donor_weight) in product(
                zip(rows, weights), repeat=2
            )
        )
        assert (row.n_rows, row.base_accuracy) == (len(skewed_rows), 1.0)
        assert row.shuffled_accuracy == pytest.approx(
            n_correct / len(skewed_rows) ** 2, abs=0.003
        )


def test_production_model_permutation_importance(spark, small_tables):
    model = load_production(Dataset(spark, small_tables)).model
    rows = run_sql(
        f"FROM ({FEATURE_ROWS}) WHERE survived IN (0, 1)", small_tables
    ).to_pylist()
    rng = random.Random(0)
    for actual in scoring_queries.permutation_importance(spark, small_tables).collect():
        shuffled = [
            {**row, actual.feature: rng.choice(rows)[actual.feature]}
            for row in rows * 4
        ]
        expected_accuracy = sum(
            (reference_margin(model, row) > 0) == row["survived"] for row in shuffled
        ) / len(shuffled)
        assert actual.n_rows == len(rows)
        assert actual.shuffled_accuracy == pytest.approx(
            expected_accuracy, abs=1 / math.sqrt(len(rows))
        )


@pytest.fixture
def released(spark, tmp_path):
    """Return a registry with two released versions of the main model.

    Version 1 predicts 0 and is in Production for a day before being replaced by version 2, which predicts 1.
    """
    versions = [(MAIN_MODEL, 1, "no"), (MAIN_MODEL, 2, "yes")]
    versions += [("other", 1, "no"), ("unsaved", 1, "gone"), ("idle", 1, "yes")]
    scheduled_minute = 35 / 60
    events = [
        (MAIN_MODEL, 1, 1, "Production", None, timestamp_at(scheduled_minute)),
        (
            MAIN_MODEL,
            1,
            2,
            "Archived",
            None,
            timestamp_at(MINUTES_PER_DAY + scheduled_minute + 0.001),
        ),
        (
            MAIN_MODEL,
            2,
            2,
            "Production",
            None,
            timestamp_at(MINUTES_PER_DAY + scheduled_minute + 0.001),
        ),
        (
            MAIN_MODEL,
            3,
            3,
            "Production",
            "since deleted",
            timestamp_at(MINUTES_PER_DAY),
        ),
        ("other", 1, 1, "Production", None, timestamp_at(0)),
        ("unsaved", 1, 1, "Production", None, timestamp_at(0)),
    ]
    artifacts = [make_constant_model("no", -1.0), make_constant_model("yes", 1.0)]
    tables = {
        "model_versions": versions,
        "stage_events": events,
        "model_artifacts": artifacts,
    }
    return create_snapshot_registry(spark, tmp_path, tables)


def create_passengers_df(spark, *ids):
    return create_df(spark, "passenger_id string", [(value,) for value in ids])


@pytest.mark.parametrize(
    ("model_name", "message"),
    [("idle", "no version in Production"), ("unsaved", "no saved artifact")],
)
def test_missing_model_preserves_existing_predictions(
    spark, released, model_name, message
):
    released.warehouse.overwrite(create_passengers_df(spark, "1"), FEATURE_TABLE)
    score_production(released)
    with pytest.raises(LookupError, match=f"'{model_name}' has {message}"):
        score_production(released, model_name)
    assert to_sorted_rows(released.warehouse.read(PREDICTIONS_TABLE)) == [("1", 1.0)]


def test_empty_table_raises_only_when_check_is_enabled(spark, released):
    released.warehouse.overwrite(create_passengers_df(spark), FEATURE_TABLE)
    score_production(released)
    with pytest.raises(ValueError, match="no rows"):
        score_production(released, check=True)


def test_scores_all_models_across_multiple_passes(spark, released, monkeypatch):
    monkeypatch.setattr(scoring, "MODELS_PER_PASS", 1)
    expected = [("other", 1, "1", 0.0), (MAIN_MODEL, 2, "1", 1.0)]
    assert (
        to_sorted_rows(score_all_models(released, create_passengers_df(spark, "1")))
        == expected
    )


def test_backfill_replaces_invalid_predictions_for_missed_day(spark, released):
    days = [date(2025, 6, 4), date(2025, 6, 5)]
    history = ScoringHistory(released)
    invalid_rows = [
        (MAIN_MODEL, 1, days[0], 1, "1", NAN),
        (MAIN_MODEL, 1, days[0], 1, "2", None),
    ]
    history.start_from_log(create_df(spark, "prediction_log", invalid_rows))
    history.score_missed_days(create_passengers_df(spark, "1"), days)
    assert to_sorted_rows(history.read()) == [(day, 2, "1", 1.0) for day in days]


def test_history_jobs_are_idempotent(spark, released):
    days = [date(2025, 6, day) for day in range(1, 6)]
    history = ScoringHistory(released)
    log_rows = [
        (MAIN_MODEL, 1, days[3], 1, "1", 0.0),
        (MAIN_MODEL, 1, days[3], 1, "2", NAN),
        (MAIN_MODEL, 1, days[4], 1, "9", 0.0),
        ("other", 1, days[1], 1, "2", 1.0),
    ]
    history.start_from_log(create_df(spark, "prediction_log", log_rows))
    unchanged_rows = [(days[3], 1, "1", 0.0), (days[3], 1, "2", NAN)]

    for expected in ([(days[4], 2, "2", 1.0)] * 2, []):
        assert (
            to_sorted_rows(
                history.score_unscored(
                    create_passengers_df(spark, "1", "2", "2", None), days[4]
                )
            )
            == expected
        )
    for _ in range(2):
        history.score_day(create_passengers_df(spark, "1", None), days[4])
    daily_rows = [(days[4], 2, "1", 1.0), (days[4], 2, None, 1.0)]
    backfilled_rows = [(days[1], 1, "1", 0.0), (days[2], 1, "1", 0.0)]
    for expected in (backfilled_rows, []):
        assert (
            to_sorted_rows(
                history.score_missed_days(
                    create_passengers_df(spark, "1"), days_between(days[0], days[4])
                )
            )
            == expected
        )
    assert_same_rows(history.read(), unchanged_rows + daily_rows + backfilled_rows)
    history.score_day(create_passengers_df(spark), days[4])
    assert_same_rows(history.read(), unchanged_rows + backfilled_rows)


def test_in_place_compaction_and_out_of_order_upserts(spark, warehouse):
    day1, day2 = date(2025, 6, 2), date(2025, 6, 3)
    final_rows = [
        ("m", 1, day1, 2, "1", 1.0, timestamp_at(5 * MINUTES_PER_DAY)),
        ("m", 1, day1, 2, "2", 1.0, timestamp_at(0)),
        ("m", 2, day2, 1, "1", 0.0, timestamp_at(MINUTES_PER_DAY)),
        ("m", 2, day2, 1, "2", NAN, timestamp_at(MINUTES_PER_DAY)),
    ]
    warehouse.overwrite(
        create_df(
            spark,
            "prediction_log",
            [*final_rows, *final_rows, ("m", 1, day1, 1, "3", 1.0, timestamp_at(0))],
        ),
        "log",
    )
    for _ in range(2):
        assert_same_rows(
            compact_log(warehouse, warehouse.read("log"), "log"), final_rows
        )
    log_df = warehouse.read("log")
    for day in (day2, day1, day2):
        latest_df = upsert_latest_predictions(
            warehouse, log_df.filter(log_df.batch_date == day)
        )
    expected = [("1", day2, 2, 0.0, 2), ("2", day1, 1, 1.0, 1)]
    assert (
        to_sorted_rows(
            latest_df.select(
                "passenger_id", "batch_date", "version_no", "prediction", "n_days"
            )
        )
        == expected
    )


def test_registered_python_model_loads_from_storage_in_new_session(spark, registry):
    job = TrainingJob("ports", roles=ROLES)
    max_child_age = 12.0
    registry.warehouse.overwrite(create_df(spark, SCHEMA, EDGE_CASE_ROWS), "rows")
    release_python_model(registry, "monday", lambda inputs: [0.0] * len(inputs), job)

    def is_child(inputs: pd.DataFrame) -> pd.Series:
        assert list(inputs.columns) == ["port", "idle", "age", "flag"]
        return (inputs["age"] <= max_child_age).fillna(False)

    with stop_at(registry, "stage_events"):
        release_python_model(registry, "tuesday", is_child, job)
    for _ in range(2):
        decision_df = release_python_model(registry, "tuesday", is_child, job)
        assert to_sorted_rows(
            decision_df.select("version_no", "outcome", "champion_version")
        ) == [(2, "forced", 1)]

    new_session_registry = Registry(
        Warehouse(spark.newSession(), registry.warehouse.root)
    )
    assert (
        score_production(
            new_session_registry, "ports", "rows", "children", roles=ROLES
        ).version_no
        == 2
    )
    expected = [
        (row["id"], float(row["age"] is not None and row["age"] <= max_child_age))
        for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        registry.warehouse.read("children").select("id", "predictions"), expected
    )


def test_explanations_match_brute_force_shapley_values(spark):
    model = make_random_model(3, fill=13.0)
    rows = EDGE_CASE_ROWS[:40] + EDGE_CASE_ROWS[::7]
    model.trees[6] = {1: Node(leaf_value=0.5)}

    def get_child_no(node, node_no, row):
        stump = {1: node, 2: Node(leaf_value=0), 3: Node(leaf_value=1)}
        return 2 * node_no + int(
            reference_margin(TreeModel({1: stump}, model.fills), row)
        )

    def compute_expectation(tree, node_no, node_rows, row, coalition):
        node = tree[node_no]
        if node.feature is None:
            return node.leaf_value
        child_rows = {
            child: [
                other
                for other in node_rows
                if get_child_no(node, node_no, other) == child
            ]
            for child in (2 * node_no, 2 * node_no + 1)
        }
        if node.feature in coalition:
            return compute_expectation(
                tree,
                get_child_no(node, node_no, row),
                child_rows[get_child_no(node, node_no, row)],
                row,
                coalition,
            )
        weights = {
            child: len(subset) / len(node_rows) if node_rows else 0.5
            for child, subset in child_rows.items()
        }
        return sum(
            weight * compute_expectation(tree, child, child_rows[child], row, coalition)
            for child, weight in weights.items()
        )

    explanations = {
        row.id: row
        for row in explain_predictions(
            model, create_df(spark, SCHEMA, rows), ROLES
        ).collect()
    }
    for row in rows[::4]:
        coalitions = [
            frozenset(coalition)
            for size in range(5)
            for coalition in combinations(ROLES.inputs, size)
        ]
        values = {
            coalition: sum(
                compute_expectation(tree, 1, rows, row, coalition)
                for tree in model.trees.values()
            )
            for coalition in coalitions
        }
        shap_values = [
            sum(
                (values[coalition | {feature}] - values[coalition])
                / (4 * math.comb(3, len(coalition)))
                for coalition in coalitions[:-1]
            )
            for feature in ROLES.inputs
        ]
        assert explanations[row["id"]][1:] == pytest.approx(
            (reference_margin(model, row), values[frozenset()], *shap_values), abs=1e-12
        )


def test_production_model_explanations_sum_to_margin(spark, small_tables):
    explanations = scoring_queries.explain_predictions(spark, small_tables).toPandas()
    assert explanations["base_margin"][0] == pytest.approx(
        explanations["margin"].mean()
    )
    total = (
        explanations.filter(like="effect_").sum(axis=1) + explanations["base_margin"]
    )
    assert (total - explanations["margin"]).abs().max() < 1e-9
