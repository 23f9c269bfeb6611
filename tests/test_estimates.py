"""Tests comparing the approximate, sketch-based reports with exact counts."""

import math
from collections import Counter
from datetime import date

import pytest

from purser.operators.monitoring import approx_passengers_per_week
from purser.operators.quality import approx_frequent_values, approx_quantiles
from purser.queries import features, monitoring
from purser.queries.features_sql import FEATURE_ROWS
from tests.support import NAN, create_df, to_sorted_rows, run_sql


@pytest.fixture(scope="module")
def feature_rows(dirty_tables):
    return run_sql(FEATURE_ROWS, dirty_tables).to_pandas()


def test_quantile_rank_error_is_within_one_percent(spark, dirty_tables, feature_rows):
    groups = {
        (pclass, feature): rows[feature].dropna()
        for pclass, rows in feature_rows.groupby(feature_rows.pclass.fillna("missing"))
        for feature in ("age", "fare")
    }
    report = features.approx_feature_quantiles(spark, dirty_tables).collect()
    expected_keys = [
        (*group, pct)
        for group, values in groups.items()
        if len(values)
        for pct in (1, 25, 50, 75, 99)
    ]
    assert sorted(row[:3] for row in report) == sorted(expected_keys)
    for row in report:
        values, quantile = groups[row.pclass, row.feature], row.quantile_pct / 100
        assert row.n_values == len(values) and (values == row.quantile_value).any()
        assert (values < row.quantile_value).sum() <= (quantile + 0.01) * len(
            values
        ) + 1
        assert (values <= row.quantile_value).sum() >= (quantile - 0.01) * len(
            values
        ) - 1


def test_quantiles_ignore_null_and_nan_but_keep_negative_and_infinite_values(spark):
    values = [
        (None, -5.0),
        ("missing", math.inf),
        (None, 2.0),
        (None, NAN),
        (None, None),
        ("gaps", NAN),
    ]
    report = approx_quantiles(
        create_df(spark, "grp string, x double", values), "grp", ["x"], [1, 50, 99]
    )
    assert to_sorted_rows(report) == [
        ("missing", "x", pct, 3, value)
        for pct, value in [(1, -5), (50, 2), (99, math.inf)]
    ]


def test_frequent_feature_values_are_within_error_bounds(
    spark, dirty_tables, feature_rows
):
    estimates = {
        row[:2]: row.approx_rows
        for row in features.approx_frequent_values(spark, dirty_tables).collect()
    }
    strings_df = feature_rows.select_dtypes(object).drop(columns="name_multiple")
    exact = Counter(
        (column, value)
        for column in strings_df
        for value in strings_df[column].dropna()
    )
    n_rows = len(feature_rows)
    assert {
        key for key, count in exact.items() if count >= 0.01 * n_rows
    } <= estimates.keys()
    assert all(
        exact[key] >= 0.005 * n_rows >= abs(estimate - exact[key])
        for key, estimate in estimates.items()
    )


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 100_000, numPartitions=5).selectExpr(
        "CASE WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'rare' "
        "WHEN id % 10 = 2 THEN NULL ELSE string(id) END AS text",
        "cast(NULL AS string) AS nothing",
    )
    ((column, value, estimate),) = approx_frequent_values(
        df, ["text", "nothing"]
    ).collect()
    assert (column, value) == ("text", "") and abs(estimate - 1000) <= 500


def test_passengers_per_week_are_within_five_percent(spark, dirty_tables):
    exact_sql = """
    WITH rows AS (
      SELECT *, date_trunc('week', batch_date)::DATE AS week_start
      FROM prediction_log WHERE passenger_id NOTNULL AND prediction IN (0, 1))
    SELECT model_name, week_start, count(*), count(DISTINCT passenger_id),
           (SELECT count(DISTINCT passenger_id) FROM rows e
            WHERE e.model_name = r.model_name AND e.week_start <= r.week_start)
    FROM rows r GROUP BY model_name, week_start"""
    estimates = to_sorted_rows(monitoring.approx_passengers_scored(spark, dirty_tables))
    for estimate, exact in zip(
        estimates, to_sorted_rows(run_sql(exact_sql, dirty_tables)), strict=True
    ):
        assert estimate[:3] == exact[:3] and estimate[3:] == pytest.approx(
            exact[3:], rel=0.05, abs=2
        )


def test_empty_string_id_is_counted_and_week_ends_on_sunday(spark):
    rows = [(8, "", 1.0), (9, "", 0.0), (9, "1", 1.0), (9, "2", NAN), (9, None, 1.0)]
    log = create_df(
        spark,
        "prediction_log",
        [("m", 1, date(2025, 6, day), 1, *fields) for day, *fields in rows],
    )
    assert to_sorted_rows(approx_passengers_per_week(log)) == [
        ("m", date(2025, 6, 2), 1, 1, 1),
        ("m", date(2025, 6, 9), 2, 2, 2),
    ]
