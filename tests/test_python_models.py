"""Tests for training Python estimators and serializing their models to files."""

import math
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException

from purser.operators.python_models import LocalEstimator, MajorityEstimator, ModelFile
from purser.operators.scoring import score, score_with_udf
from purser.operators.splitting import holdout_split
from purser.operators.validation import Holdout
from purser.plans.history import ScoringHistory
from purser.plans.scoring import load_production, score_all_models
from purser.plans.training import release_python_model, train_and_promote
from tests.support import assert_same_rows, create_df, to_sorted_rows, stop_at
from tests.test_training import JOB, ROLES, customers


def make_majority_job(*columns: str):
    return replace(JOB, estimator=MajorityEstimator(columns, ROLES.label))


def test_udf_scoring_supports_arbitrary_result_types(spark):
    df = create_df(
        spark, "customer int, months double", [(1, 2.0), (2, None)]
    ).coalesce(1)
    struct_type = "struct<n: int, chances: array<float>>"
    cases = {
        "string": (
            lambda inputs: np.where(inputs["months"].isna(), "gap", "known"),
            ["known", "gap"],
        ),
        "bigint": (lambda inputs: inputs["months"] * 2, [4, None]),
        "double": (lambda inputs: np.ones((2, 1), bool), [1.0, 1.0]),
        "array<double>": (
            lambda inputs: pd.DataFrame({"no": [1, 0], "yes": [0, 1]}),
            [[1.0, 0.0], [0.0, 1.0]],
        ),
        "array<string>": (lambda inputs: [["a", "b"], []], [["a", "b"], []]),
        struct_type: (
            lambda inputs: {"chances": np.eye(2), "n": [7, 8]},
            [(7, [1.0, 0.0]), (8, [0.0, 1.0])],
        ),
    }
    for result_type, (model, expected) in cases.items():
        scored_df = score_with_udf(df, lambda: model, ROLES, "answer", result_type)
        assert [row.answer for row in scored_df.collect()] == expected
        assert dict(scored_df.dtypes)["answer"] == result_type.replace(" ", "")
    with pytest.raises(PySparkException, match="4 answers for 2 rows"):
        score_with_udf(df, lambda: lambda inputs: np.eye(2), ROLES).collect()


def test_large_model_is_distributed_as_file_and_predicts_probabilities(spark, registry):
    class LargeModel:
        weights = np.linspace(0, 1, 2_000_001)

        def predict_proba(self, inputs):
            return np.tile(
                [self.weights[500_000], self.weights[1_500_000]], (len(inputs), 1)
            )

    release_python_model(registry, "launch", LargeModel(), JOB)
    model = load_production(registry, "churn", ROLES).model
    assert len(str(registry["model_folders"].collect())) + len(str(model)) < 1_000
    for _ in range(2):
        scored_df = model.probabilities(customers(spark), ROLES)
        assert to_sorted_rows(scored_df.select("probabilities").distinct()) == [
            ([0.25, 0.75],)
        ]
    assert sum(model.name in path for path in spark.sparkContext.listFiles) == 1


def test_passthrough_columns_do_not_affect_split(spark, as_if_large):
    df = spark.range(900).selectExpr(
        "if(id < 400, NULL, id % 90) AS key", "id % 7 AS carried"
    )
    split_df = holdout_split(df, drawn_on=["key"])
    assert_same_rows(split_df.drop("carried"), holdout_split(df.select("key")))
    assert_same_rows(split_df.drop("split_name"), df)


def test_estimator_is_fitted_on_training_split_and_full_dataset(spark, registry):
    fit_inputs = []

    class SpyEstimator:
        def fit(self, df):
            fit_inputs.append(to_sorted_rows(df))
            assert df.columns == [*ROLES.inputs, ROLES.label]
            return lambda inputs: [
                float("churned" in inputs or "customer" in inputs)
            ] * len(inputs)

    registry.warehouse.overwrite(customers(spark), "customers")
    decision = train_and_promote(
        registry, "launch", replace(JOB, estimator=SpyEstimator()), "customers"
    ).first()
    train_rows, all_rows = sorted(fit_inputs, key=len)
    expected_df = Holdout.draw(customers(spark), ROLES).rows.filter(
        "split_name = 'training'"
    )
    assert_same_rows(train_rows, expected_df.drop(ROLES.key, "split_name"))
    assert len(all_rows) == 400 and decision.recall_training == round(
        sum(not row[-1] for row in train_rows) / 300, 2
    )


def test_promotion_compares_python_and_tree_model_versions(spark, registry):
    registry.warehouse.overwrite(customers(spark), "customers")
    with stop_at(registry, "stage_events"):
        train_and_promote(registry, "0", make_majority_job("plan"), "customers")
    jobs = [make_majority_job("plan"), JOB, make_majority_job("complained")]
    decisions = [
        train_and_promote(registry, str(i), job, "customers").first()
        for i, job in enumerate(jobs)
    ]
    assert [(row.version_no, row.outcome, row.champion_score) for row in decisions] == [
        (1, "first", None),
        (2, "promoted", decisions[0].f1_testing),
        (3, "rejected", 1.0),
    ]


def test_scoring_jobs_support_python_model_versions(spark, registry):
    df = customers(spark).selectExpr("string(customer) AS customer", *ROLES.inputs)
    release_python_model(registry, "launch", lambda inputs: inputs["plan"].isna(), JOB)
    expected_df = df.selectExpr("1L", "customer", "double(plan IS NULL)")
    assert_same_rows(
        score_all_models(registry, df, roles=ROLES).drop("model_name"), expected_df
    )
    tomorrow = datetime.now(UTC).date() + timedelta(days=1)
    backfilled_df = ScoringHistory(registry, "churn", roles=ROLES).score_missed_days(
        df, [tomorrow]
    )
    assert_same_rows(backfilled_df.drop("batch_date"), expected_df)


def test_local_estimator_is_fitted_on_bounded_partitions(spark):
    class PlanRateClassifier:
        def fit(self, inputs, labels):
            self.n_rows, self.rates = (
                len(labels),
                labels.groupby(inputs["plan"].fillna("none")).mean().to_dict(),
            )

        def predict(self, inputs):
            return np.array(
                [
                    self.rates.get(plan, 0) > 0.5
                    for plan in inputs["plan"].fillna("none")
                ]
            )

    df = customers(spark)
    assert LocalEstimator(PlanRateClassifier(), ROLES.label).fit(df).n_rows == 400
    ensemble = LocalEstimator(PlanRateClassifier(), ROLES.label, rows_per_fit=150).fit(
        df.select("plan", ROLES.label)
    )
    sizes = [member.n_rows for member in ensemble.members]
    assert len(sizes) == math.ceil(400 / 150) and sum(sizes) == 400 and max(sizes) < 180
    scored_df = score(ModelFile.of(spark, ensemble), df, ROLES)
    assert to_sorted_rows(
        scored_df.filter("predictions = 1").select("plan").distinct()
    ) == [("",)]


def test_saved_model_receives_only_declared_feature_columns(spark, tmp_path):
    class PlanOnlyModel:
        input_columns = ("plan", ROLES.label)

        def predict(self, inputs):
            return [float(list(inputs.columns) == ["plan"])] * len(inputs)

    df = customers(spark)
    ModelFile.of(spark, PlanOnlyModel()).save(spark, str(tmp_path / "model"))
    scored_df = score(ModelFile.load(spark, str(tmp_path / "model")), df, ROLES)
    assert_same_rows(scored_df, df.selectExpr("*", "1D AS predictions"))
    assert ModelFile.of(
        spark, MajorityEstimator(["plan"], ROLES.label).fit(df)
    ).inputs == ("plan",)
