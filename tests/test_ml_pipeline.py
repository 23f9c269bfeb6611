"""Tests for the preprocessing and classifier MLlib pipeline stages."""

import json
import os
import subprocess
import sys
from dataclasses import replace

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from purser.operators import boosting
from purser.operators.boosting import build_gbt_classifier, fit_classifier
from purser.operators.features import labelled
from purser.operators.ml_pipeline import (
    FeatureEncoder,
    SparkPipeline,
    TabularClassifier,
    trees_as_pipeline,
)
from purser.operators.model import Node, TreeModel
from purser.operators.preprocessing import Preprocessor
from purser.operators.scoring import score
from purser.plans.scoring import export_pipeline, load_production
from purser.plans.training import train_and_promote
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    to_sorted_rows,
    reference_margin,
)
from tests.test_training import JOB, ROLES, customers

# Scores with each saved model in a Spark application that cannot import purser.
STOCK_SPARK_SCRIPT = """
import importlib.util, json, sys
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

assert importlib.util.find_spec("purser") is None
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
results = []
for folder in sys.argv[2:]:
    scored = PipelineModel.load(folder).transform(spark.read.parquet(sys.argv[1])).select("customer", "prediction")
    results.append({"rows": scored.collect(), "plan": scored._jdf.queryExecution().executedPlan().toString()})
print(json.dumps(results))
"""


def make_small_classifier() -> TabularClassifier:
    return TabularClassifier(build_gbt_classifier(JOB.settings)).setRoles(ROLES)


def test_encoder_matches_preprocessor_vectors(spark, tmp_path):
    df = customers(spark).selectExpr("*", "double(NULL) AS never_known")
    roles = replace(ROLES, numeric=("months", "never_known"))
    FeatureEncoder().setRoles(roles).save(str(tmp_path / "encoder"))
    encoder = FeatureEncoder.load(str(tmp_path / "encoder")).fit(labelled(df, roles))
    expected_df = Preprocessor.fit(labelled(df, roles), roles).vectors(df, ["customer"])
    assert (
        encoder.transform(df).select("customer", "features").collect()
        == expected_df.collect()
    )


def test_encoder_rejects_high_cardinality_column_before_collecting(spark, monkeypatch):
    monkeypatch.setattr(boosting, "MAX_SLOTS", 100)
    with pytest.raises(ValueError, match="customer has 401 categories"):
        FeatureEncoder(categoricalCols=["plan", "customer"]).fit(customers(spark))


def test_stock_spark_loads_and_scores_models_without_python_udfs(spark, tmp_path):
    df = customers(spark, noise=0.1)
    df.write.parquet(str(tmp_path / "rows"))
    pipeline = SparkPipeline(make_small_classifier().fit(df))
    tree_model = fit_classifier(df, ROLES, JOB.settings)
    pipeline.save(spark, str(tmp_path / "fitted"))
    trees_as_pipeline(tree_model).save(str(tmp_path / "exported"))

    command = [sys.executable, "-c", STOCK_SPARK_SCRIPT, "rows", "fitted", "exported"]
    stdout = subprocess.check_output(
        command, cwd=tmp_path, env=os.environ | {"PYTHONPATH": ""}, timeout=600
    )
    for model, result in zip(
        (pipeline, tree_model), json.loads(stdout.splitlines()[-1]), strict=True
    ):
        assert "Python" not in result["plan"]
        assert_same_rows(
            result["rows"], score(model, df, ROLES).select("customer", "predictions")
        )


def test_exported_trees_match_reference_margins_exactly(spark):
    df = customers(spark)
    splits = [
        Node("plan", category)
        for category in ("it's ${x}\n", "", "missing", "__THIS__")
    ]
    splits += [
        Node(name, threshold=limit)
        for name in ("months", "complained")
        for limit in (1e-9, 9.0, float("inf"))
    ]
    stumps = {
        i: {1: split, 2: Node(leaf_value=-0.1), 3: Node(leaf_value=2.0**i)}
        for i, split in enumerate(splits)
    }
    model = TreeModel(stumps, {"months": 9.0})
    for row in trees_as_pipeline(model).transform(df).collect():
        assert (row.margin, row.prediction) == (
            reference_margin(model, row),
            reference_margin(model, row) > 0,
        )


def test_stages_support_mllib_tuning_and_other_classifiers(spark):
    df = labelled(customers(spark), ROLES)
    tree = DecisionTreeClassifier()
    tuned_model = TrainValidationSplit(
        estimator=TabularClassifier(tree).setRoles(ROLES),
        estimatorParamMaps=ParamGridBuilder().addGrid(tree.maxDepth, [1, 4]).build(),
        evaluator=MulticlassClassificationEvaluator(labelCol=ROLES.label),
        seed=1,
    ).fit(df)
    assert tuned_model.validationMetrics[0] < tuned_model.validationMetrics[1] == 1
    pipeline = Pipeline(
        stages=[
            FeatureEncoder(categoricalCols=["plan"]),
            LogisticRegression(labelCol=ROLES.label),
        ]
    )
    assert to_sorted_rows(
        pipeline.fit(df)
        .transform(df)
        .filter("prediction = 1")
        .select("plan")
        .distinct()
    ) == [("",)]


def test_pipeline_model_is_trained_promoted_scored_and_exported(
    spark, registry, tmp_path
):
    df = customers(spark).selectExpr("*", "'kept' AS prediction")
    registry.warehouse.overwrite(df, "customers")
    decision = train_and_promote(
        registry, "launch", replace(JOB, estimator=make_small_classifier()), "customers"
    ).first()
    assert (decision.outcome, decision.n_testing, decision.f1_testing) == (
        "first",
        100,
        1.0,
    )
    scored_df = score(
        load_production(registry, "churn", ROLES).model,
        registry.warehouse.read("customers"),
        ROLES,
    )
    assert "Python" not in get_physical_plan(
        scored_df
    ) and "Exchange" not in get_physical_plan(scored_df)
    assert_same_rows(scored_df.drop("predictions"), df)
    assert labelled(scored_df, ROLES).filter("predictions != churned").isEmpty()
    assert (
        export_pipeline(registry, str(tmp_path / "exported"), "churn", ROLES).version_no
        == 1
    )
