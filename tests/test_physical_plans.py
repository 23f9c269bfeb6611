"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest
from pyspark.sql.functions import col

from purser.operators.csv_records import get_latest_records
from purser.operators.point_in_time import features_as_of
from purser.operators.quality import audit_keys
from purser.operators.scoring import score
from purser.plans.features import build_features
from purser.plans.scoring import load_production
from purser.queries import features, monitoring, registry, runs, scoring
from purser.queries.inputs import (
    loaded_features,
    load_passenger_sources,
    create_scratch_registry,
)
from purser.sources.datasets import Dataset
from tests.support import assert_same_rows, timestamp_at, create_df

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_feature_join_shuffles_each_source_once_without_python_udfs(
    spark, small_tables, explain
):
    plan = explain(loaded_features(spark, small_tables))
    assert count_plan_nodes(plan, "Exchange") == 3 and "Python" not in plan


def test_key_audit_compares_full_rows_only_for_duplicate_keys(spark, monkeypatch):
    df = spark.range(5_000).selectExpr(
        "if(id < 4996, id, id % 2) AS key", "if(id = 4999, 7, id % 2) AS value"
    )
    distinct, input_counts = type(df).distinct, []
    monkeypatch.setattr(
        type(df),
        "distinct",
        lambda self: input_counts.append(self.count()) or distinct(self),
    )
    audit_df = audit_keys({"all": df, "few": df.filter("key > 9")}, "key")
    assert_same_rows(
        audit_df,
        [("all", 5_000, 0, 4_996, 2, 1, 0, 0), ("few", 4_986, 0, 4_986, 0, 0, 0, 10)],
    )
    assert input_counts == [6, 0]


def test_report_prunes_unused_columns(spark, small_tables, explain):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        explain(features.approx_feature_quantiles(spark, small_tables)),
    )
    assert sorted(schemas) == [
        "passenger_id:string",
        "passenger_id:string,age:double",
        "passenger_id:string,fare:double,pclass:string",
    ]


@pytest.mark.parametrize("n_hot", [0, 300])
def test_point_in_time_join_shuffles_events_once(spark, explain, n_hot):
    keys = [str(i) for i in range(60)]
    source_dfs = [
        create_df(spark, "passenger_tickets", [(key, None, 1.0) for key in keys]),
        create_df(
            spark, "passenger_demographics", [(key, f"name {key}") for key in keys]
        ),
        create_df(spark, "passenger_outcomes", [(key, 1) for key in keys]),
    ]
    lines_df = create_df(
        spark, "csv_lines", [(1, 2, "tickets", timestamp_at(5), "7,,2,,,,")]
    )
    events = [
        (key, timestamp_at(minute)) for key in keys + ["7"] * n_hot for minute in (4, 6)
    ]
    result_df = features_as_of(
        create_df(spark, "passenger_id string, at timestamp", events),
        "at",
        source_dfs,
        lines_df,
    )
    if not n_hot:
        plan = explain(result_df)
        assert (
            count_plan_nodes(plan, "Window"),
            count_plan_nodes(plan, "Exchange"),
        ) == (1, 4)
    expected = [
        (key, 2.0 if (key, ts) == ("7", timestamp_at(6)) else 1.0, f"name {key}", 1)
        for key, ts in events
    ]
    assert_same_rows(
        result_df.select("passenger_id", "fare", "full_name", "survived"), expected
    )


def test_scoring_uses_one_python_udf_and_no_shuffle(
    spark, small_tables, warehouse, explain
):
    model = load_production(Dataset(spark, small_tables)).model
    plan = explain(
        score(
            model,
            build_features(warehouse, *load_passenger_sources(spark, small_tables)),
        )
    )
    assert (
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "ArrowEvalPython"),
    ) == (0, 1)


@pytest.mark.parametrize(
    "query",
    [
        scoring.shadow_score_candidates,
        scoring.staged_tree_metrics,
        scoring.segment_metrics,
    ],
)
def test_model_report_evaluates_trees_once(spark, small_tables, explain, query):
    assert count_plan_nodes(explain(query(spark, small_tables)), "ArrowEvalPython") == 1


def test_csv_line_is_parsed_once_despite_downstream_filter(
    spark, small_tables, explain
):
    latest_df = get_latest_records(
        Dataset(spark, small_tables)["csv_lines"], "passenger_id"
    )
    assert (
        explain(latest_df.filter(col("tickets.fare") > 0)).count("regexp_extract_all")
        == 1
    )


def test_leaderboard_applies_partial_top_k_before_shuffle(spark, small_tables, explain):
    assert re.search(
        r"row_number\(\), 3, Partial",
        explain(runs.run_leaderboard(spark, small_tables)),
    )


@pytest.mark.parametrize(
    "query",
    [
        registry.decide_promotion,
        registry.resolve_production,
        monitoring.live_metrics_daily,
    ],
)
def test_per_model_queries_avoid_single_task_bottlenecks(
    spark, small_tables, explain, query
):
    assert not re.search(
        "Window|SinglePartition|Cartesian|NestedLoop",
        explain(query(spark, small_tables)),
    )


def test_registry_filters_are_pushed_down_to_scan(spark, small_tables, explain):
    assert "In(model_name, [a,b])" in explain(
        create_scratch_registry(spark, small_tables).only(["a", "b"])["stage_events"]
    )
    assert "EqualTo(metric_name,f1_testing)" in explain(
        registry.version_metrics(spark, small_tables)
    )
