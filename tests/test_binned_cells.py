"""Tests for training on binned cells, using MLlib's models on the same cells as the reference."""

from dataclasses import replace

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, expr, zip_with

from purser.operators import binned_cells, boosting
from purser.operators.boosting import LEAF_STEPS, TrainingSet, TreeSettings
from purser.operators.features import count_cells, labelled
from purser.operators.model import margins
from purser.session import run_concurrently
from purser.sources.scratch import materialize
from tests.test_training import ROLES, customers


def create_noisy_cells(spark, n_cells, n_classes=2, n_months=700):
    """Create cells whose numeric feature has nulls, infinities and more distinct values than candidate splits."""
    months = f"CASE id % 50 WHEN 0 THEN NULL WHEN 1 THEN double('inf') ELSE pmod(hash(id, 1), {n_months}) - 9D END"
    df = spark.range(n_cells).selectExpr(
        "id",
        "nullif(string(pmod(hash(id), 7)), '0') AS plan",
        f"{months} AS months",
        "nullif(pmod(hash(id, 2), 3), 2) = 1 AS complained",
        "1L + pmod(hash(id, 3), 5) AS weight",
    )
    signal = "int(plan <=> '3') + int(coalesce(months > 200, complained, false)) + int(pmod(hash(id, 4), 4) = 0)"
    return materialize(
        df.withColumn("churned", expr(f"({signal}) % {n_classes}")).drop("id")
    )


def max_margin_difference(cells, expected, actual):
    """Return the maximum absolute margin difference over all cells and boosting iterations."""
    diffs = zip_with(
        margins(expected, running=True),
        margins(actual, running=True),
        lambda a, b: F.abs(a - b),
    )
    return cells.agg(F.max(array_max(diffs))).first()[0]


@pytest.fixture
def bin_all(monkeypatch):
    return lambda: monkeypatch.setattr(boosting, "_MAX_VECTOR_CELLS", 0)


def test_binned_training_matches_mllib_boosted_trees(spark, bin_all):
    cells = create_noisy_cells(spark, 3_000)
    settings = TreeSettings(4, 3)
    bin_all()
    training_set = TrainingSet(cells, ROLES)
    expected = training_set.export(training_set.boost(settings))
    assert (
        max_margin_difference(cells, [expected], [training_set.fit(settings)])
        <= 1 / LEAF_STEPS
    )


def test_large_training_set_is_fitted_without_one_hot_vectors(spark, monkeypatch):
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("MLlib was given all cells")
    )
    assert (
        len(
            TrainingSet(create_noisy_cells(spark, 70_000), ROLES)
            .fit(TreeSettings(2, 2))
            .trees
        )
        == 2
    )


def test_single_class_binned_cells_produce_single_leaf_trees(spark, bin_all):
    bin_all()
    cells = count_cells(labelled(customers(spark), ROLES), ROLES).filter("churned = 1")
    assert [
        list(tree)
        for tree in TrainingSet(cells, ROLES).fit(TreeSettings(2, 3)).trees.values()
    ] == [[1], [1]]


def test_concurrent_fits_share_cores_with_bounded_tasks_and_identical_trees(
    spark, bin_all, monkeypatch
):
    bin_all()
    monkeypatch.setattr(binned_cells, "_MIN_CELLS_PER_TASK", 1)
    cells = create_noisy_cells(spark, 3_000)
    n_cores = spark.sparkContext.defaultParallelism

    def fit():
        training_set = TrainingSet(cells, ROLES)
        return training_set._binned.blocks.getNumPartitions(), training_set.fit(
            TreeSettings(2, 2)
        )

    concurrent_jobs = [fit, *[list] * 3]
    n_partitions, model = run_concurrently(spark, concurrent_jobs)[0]
    assert n_partitions == n_cores // 4
    assert fit() == (n_cores, model)
    monkeypatch.setattr(binned_cells, "_MAX_CELLS_PER_TASK", 500)
    assert run_concurrently(spark, concurrent_jobs)[0] == (6, model)
