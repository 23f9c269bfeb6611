import random
from dataclasses import replace
from zlib import crc32

import pytest

from purser.operators import boosting
from purser.operators.boosting import TreeSettings
from purser.operators.scoring import score
from purser.operators.target_encoding import (
    TargetEncodedTreeEstimator,
    TargetEncoder,
    apply_target_encodings,
)
from purser.plans.features import store_target_encodings
from purser.plans.scoring import load_production
from purser.plans.training import TrainingJob, train_and_promote
from purser.schemas import Roles
from tests.support import assert_same_rows, create_df

ROLES = Roles("id", "label")
SCHEMA = "id string, shop string, label int"


def generate_edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    choices = [
        [None, "é", "123456789", *"abcdefgh"],
        [None, "missing", "", "x", "X", "y"],
        [0, 1, 1, None, 9],
    ]
    return [tuple(map(rng.choice, choices)) for _ in range(120)] + [
        ("a", "once", 1),
        ("b", "never labelled", None),
    ]


def reference_target_encoding(shop, training_rows, smoothing):
    prior = sum(label for *_, label in training_rows) / len(training_rows)
    labels = [
        label
        for _, row_shop, label in training_rows
        if row_shop == shop or {row_shop, shop} == {None, "missing"}
    ]
    return (
        (sum(labels) + smoothing * prior) / (len(labels) + smoothing)
        if labels
        else prior
    )


@pytest.mark.parametrize("smoothing", [0, 10])
def test_encodings_match_reference_and_are_persisted_for_inference(
    spark, warehouse, as_if_large, smoothing
):
    rows, expected = generate_edge_case_rows(), []
    folds = {key: crc32((key or "").encode()) % 4 + 1 for key, *_ in rows}
    labelled_rows = [row for row in rows if row[2] in (0, 1)]
    for key, shop, label in rows:
        training_rows = [
            row
            for row in labelled_rows
            if label not in (0, 1) or folds[row[0]] != folds[key]
        ]
        expected.append(
            (
                key,
                shop,
                label,
                folds[key],
                reference_target_encoding(shop, training_rows, smoothing),
            )
        )
    encoded_df = store_target_encodings(
        warehouse, create_df(spark, SCHEMA, rows), ["shop"], smoothing, "codes", ROLES
    )
    assert_same_rows(encoded_df, expected)

    shops = [None, "", "once", "unseen"]
    inference_df = apply_target_encodings(
        create_df(spark, "shop string", [(shop,) for shop in shops]),
        warehouse.read("codes"),
    )
    assert_same_rows(
        inference_df,
        [
            (shop, reference_target_encoding(shop, labelled_rows, smoothing))
            for shop in shops
        ],
    )


def test_out_of_fold_encoding_prevents_target_leakage(spark):
    def get_encodings_for_id_a(rows):
        df = create_df(spark, SCHEMA, rows)
        encoded_df = TargetEncoder(df, ["shop"], ROLES).encode_out_of_fold(df)
        return encoded_df.filter("id = 'a' AND label IN (0, 1)").drop("label")

    flipped_rows = [
        (key, shop, 1 - label if key == "a" and label in (0, 1) else label)
        for key, shop, label in generate_edge_case_rows()
    ]
    assert_same_rows(
        get_encodings_for_id_a(flipped_rows),
        get_encodings_for_id_a(generate_edge_case_rows()),
    )


def test_high_cardinality_features_use_one_slot_each_without_overfitting(
    spark, registry, monkeypatch
):
    monkeypatch.setattr(boosting, "MAX_SLOTS", 2)
    columns = [
        "id",
        "string(id % 200) AS shop",
        "string(-id) AS receipt",
        "int(pmod(hash(id % 200), 2)) AS label",
    ]
    registry.warehouse.overwrite(spark.range(4_000).selectExpr(*columns), "sales")
    roles = replace(ROLES, categorical=("shop",))
    job = TrainingJob(
        "sales",
        roles=roles,
        estimator=TargetEncodedTreeEstimator(
            ["receipt", "shop"], roles, TreeSettings(1, 1)
        ),
    )
    assert train_and_promote(registry, "launch", job, "sales").first().f1_testing == 1
    model = load_production(registry, "sales", roles).model
    sales_df = registry.warehouse.read("sales")
    assert model.trees.inputs == ["shop_code"]
    assert_same_rows(
        score(model, sales_df, roles), sales_df.selectExpr("*", "double(label)")
    )
