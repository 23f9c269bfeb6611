"""Tests for bucketed tables in Spark's in-memory catalog."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from purser.operators.skew import left_join_bucketed
from purser.plans.features import (
    bucketed_feature_rows,
    build_bucketed_features,
    store_bucketed_sources,
)
from purser.plans.scoring import score_bucketed, score_production
from purser.queries.features_sql import FEATURE_ROWS
from purser.queries.inputs import load_passenger_sources, create_scratch_registry
from purser.queries.scoring_sql import PRODUCTION_PREDICTIONS
from purser.schemas import FEATURE_TABLE, PREDICTIONS_TABLE
from purser.sources.catalog import BucketedTables
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan


@pytest.fixture
def tables(spark, tmp_path) -> BucketedTables:
    return BucketedTables(
        spark, tmp_path.name, "passenger_id", 5, str(tmp_path / "it's here")
    )


def test_bucketed_sources_are_joined_without_any_exchange(spark, tables, small_tables):
    store_bucketed_sources(tables, load_passenger_sources(spark, small_tables))
    plan = get_physical_plan(bucketed_feature_rows(tables))
    assert "Exchange" not in plan and plan.count("Bucketed: true") == 3
    for _ in range(2):
        features = build_bucketed_features(tables)
        assert_matches_sql(features, FEATURE_ROWS, small_tables)
    assert (
        len(features.inputFiles())
        == len(tables.read("tickets").inputFiles())
        == tables.n_buckets
    )
    assert "Exchange" not in get_physical_plan(features.groupBy("passenger_id").count())

    registry = create_scratch_registry(spark, small_tables)
    score_production(registry, feature_table=tables.qualified(FEATURE_TABLE))
    assert_matches_sql(
        registry.warehouse.read(PREDICTIONS_TABLE), PRODUCTION_PREDICTIONS, small_tables
    )

    score_bucketed(registry, tables)
    predictions = tables.read(PREDICTIONS_TABLE)
    assert_matches_sql(predictions, PRODUCTION_PREDICTIONS, small_tables)
    joined = predictions.join(tables.read("outcomes").hint("merge"), "passenger_id")
    assert "Exchange" not in get_physical_plan(joined)
    assert (
        get_physical_plan(joined.filter("passenger_id = '7'")).count(
            "SelectedBucketsCount: 1 out of 5"
        )
        == 2
    )


def test_failed_overwrite_keeps_old_rows_and_table_can_be_rebuilt_from_itself(
    spark, tables
):
    tables.overwrite(
        spark.range(3).selectExpr("string(id) AS passenger_id", "id AS n"), "counts"
    )
    for step in (1, 2):
        with pytest.raises(Exception, match="stopped here"):
            tables.overwrite_as_placed(
                tables.read("counts").filter("n < 2 OR raise_error('stopped here')"),
                "Counts",
            )
        tables.overwrite(
            tables.read("counts").selectExpr(
                "passenger_id", "n + 1 AS n", f"0 AS new_{step}"
            ),
            "counts",
        )
        assert tables.read("counts").columns == ["passenger_id", "n", f"new_{step}"]
        assert_same_rows(
            tables.read("counts"), [(str(i), i + step, 0) for i in range(3)]
        )


def test_hot_key_is_split_across_write_and_join_tasks(spark, as_if_large, tables):
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS passenger_id"
    )
    base = spark.range(0, 3_000, numPartitions=6).selectExpr(key_expr, "id")
    other = spark.range(500).selectExpr(
        "if(id < 2, 'hot', string(id)) AS passenger_id", "id AS other"
    )
    tables.overwrite(base, "base")
    tables.overwrite(other, "other")
    assert (
        tables.read("base")
        .groupBy(input_file_name())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 400
    )

    joined = left_join_bucketed(
        tables.read("base"), [tables.read("other")], "passenger_id"
    )
    assert_same_rows(joined, base.join(other, "passenger_id", "left"))
    tasks = (
        joined.withColumn("task", spark_partition_id())
        .filter("passenger_id = 'hot'")
        .select("task")
        .distinct()
    )
    assert tasks.count() > 1
