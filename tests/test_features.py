"""Tests for feature derivation and the feature join. All names and tickets are synthetic."""

import math

import pytest

from purser.operators.features import (
    demographic_features,
    feature_columns,
    build_feature_rows,
    ticket_features,
)
from purser.operators.point_in_time import features_as_of
from purser.plans.features import build_features, create_features, upsert_features
from purser.session import session_settings
from purser.sources.datasets import Dataset
from tests.support import NAN, assert_same_rows, timestamp_at, create_df


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_ticket_features(spark, ansi):
    cases = [
        (("Rb/7. 41", 7.25, None), ("RB", None, "0", 7.0)),
        (("4711", 10.5, "K12"), (None, "K", "1", 11.0)),
        (("12 ab", -12.5, ""), ("AB", "", "1", -13.0)),
        (("Øre 5", 0.49999999999999994, " K1  K2 "), ("RE", " ", "5", 0.0)),
        (("", NAN, "𝔸1 B2"), (None, "𝔸", "2", NAN)),
        (("x" * 5000, math.inf, "k1"), ("X" * 5000, "k", "1", math.inf)),
        ((None, None, None), (None, None, "0", None)),
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        derived = ticket_features(
            create_df(
                spark,
                "ticket string, fare double, cabin string",
                [raw for raw, _ in cases],
            )
        )
        assert_same_rows(derived.drop("fare"), [expected for _, expected in cases])


def test_demographic_features(spark):
    cases = [
        (("Vor, Mr. Zel J.", 22.0), (22.0, "Mr", None, "0")),
        (("Vor, Mrs. Ana (Ana Kel)", NAN), (None, "Mrs", "Ana Kel", "1")),
        (('Vor, Miss. Bo ("Bee")', 0.5), (0.5, "Miss", None, "0")),
        (("St. Vor, Dr. Di (A-B) () (x (Di Kel))", -4.0), (-4.0, "St", "Di Kel", "1")),
        (("Vor, Señora. Ida ( )", 200.0), (200.0, "ora", " ", "1")),
        (("a" * 20_000 + " (open", None), (None, "", None, "0")),
        ((None, None), (None, None, None, "0")),
    ]
    df = create_df(
        spark,
        "passenger_demographics",
        [{"full_name": name, "age": age} for (name, age), _ in cases],
    )
    derived = demographic_features(df).select(
        "age", "name_prefix", "name_secondary", "name_multiple"
    )
    assert_same_rows(derived, [expected for _, expected in cases])


def test_join_keeps_every_ticket_and_fans_out_on_duplicate_keys(spark):
    tickets = create_df(spark, "passenger_tickets", [("1",), ("2",), ("02",), (None,)])
    demographics = create_df(
        spark,
        "passenger_demographics",
        [("1", "A"), ("1", "B"), ("3", "C"), (None, "D")],
    )
    outcomes = create_df(spark, "passenger_outcomes", [("2", 1), (None, 0)])
    assert_same_rows(
        build_feature_rows(tickets, demographics, outcomes).select(
            "passenger_id", "full_name", "name_multiple", "survived"
        ),
        [
            ("1", "A", "0", None),
            ("1", "B", "0", None),
            ("2", None, None, 1),
            ("02", None, None, None),
            (None,) * 4,
        ],
    )


def test_feature_columns_exclude_key_and_label(spark):
    df = create_df(spark, "id string, b int, label int, a int", [])
    assert (
        feature_columns(df, "id", "label")
        == feature_columns(df.drop("label"), "id", "label")
        == ["b", "a"]
    )


def test_upsert_replaces_only_delivered_feeds_and_is_idempotent(spark, warehouse):
    sources = [
        create_df(
            spark,
            "passenger_tickets",
            [("1", None, 5.0), ("1", None, 6.0), ("2", None, 7.0), (None, None, 8.0)],
        ),
        create_df(spark, "passenger_demographics", [("1", "Old"), ("3", "Waiting")]),
        create_df(spark, "passenger_outcomes", [("1", 0)]),
    ]
    lines = create_df(
        spark,
        "csv_lines",
        [
            (1, 2, "demographics", timestamp_at(9), "1,Newest,,,"),
            (2, 2, "demographics", timestamp_at(1), "1,Earlier,,,"),
            (3, 2, "tickets", timestamp_at(1), "3,,9,,,,"),
            (3, 3, "tickets", timestamp_at(1), ",,10,,,,"),
            (4, 2, "outcomes", timestamp_at(1), "4,1"),
        ],
    )
    build_features(warehouse, *sources)
    for _ in range(2):
        merged = upsert_features(warehouse, sources, lines)
        assert_same_rows(
            merged.select("passenger_id", "fare", "full_name", "survived", "touched"),
            [
                ("1", 5.0, "Newest", 0, True),
                ("1", 6.0, "Newest", 0, True),
                ("2", 7.0, None, None, False),
                ("3", 9.0, "Waiting", None, True),
                (None, 8.0, None, None, False),
            ],
        )


def test_incremental_upserts_match_single_upsert_and_write_only_affected_rows(
    spark, warehouse
):
    sources = [
        create_df(spark, "passenger_tickets", [(str(i), None, 1.0) for i in range(40)]),
        create_df(spark, "passenger_demographics", [("1", "Loaded")]),
        create_df(spark, "passenger_outcomes", []),
    ]
    first_batch = [
        (1, 2, "demographics", timestamp_at(5), "1,Corrected,,,"),
        (2, 2, "tickets", timestamp_at(5), "2,,2,,,,"),
    ]
    second_batch = [
        (3, 2, "tickets", timestamp_at(9), "1,,3,,,,"),
        (4, 2, "demographics", timestamp_at(1), "1,Late but older,,,"),
    ]
    for table in ("stepwise", "at_once"):
        build_features(warehouse, *sources, table)
    upsert_features(
        warehouse,
        sources,
        create_df(spark, "csv_lines", first_batch + second_batch),
        "at_once",
    )
    upsert_features(
        warehouse, sources, create_df(spark, "csv_lines", first_batch), "stepwise"
    )
    files_before = set(warehouse.read("stepwise").inputFiles())

    upsert_features(
        warehouse, sources, create_df(spark, "csv_lines", second_batch), "stepwise"
    )
    merged = warehouse.read("stepwise")
    assert_same_rows(merged, warehouse.read("at_once"))
    assert_same_rows(
        merged.filter("passenger_id = '1'").select("fare", "full_name"),
        [(3.0, "Corrected")],
    )
    assert (
        files_before < set(merged.inputFiles())
        and spark.read.parquet(*set(merged.inputFiles()) - files_before).count() == 1
    )

    build_features(warehouse, *sources, "stepwise")
    rebuilt = upsert_features(
        warehouse, sources, create_df(spark, "csv_lines", second_batch[:1]), "stepwise"
    )
    assert_same_rows(
        rebuilt.filter("fare != 1").select("passenger_id", "full_name"),
        [("1", "Loaded")],
    )


def test_create_features_scans_input_once(spark, as_if_large, warehouse, small_tables):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    lines = Dataset(spark, small_tables)["csv_lines"]
    create_features(warehouse, lines.mapInArrow(count_rows, lines.schema))
    assert n_read.value == lines.count()


def test_point_in_time_features_use_only_lines_landed_by_lookup_time(spark):
    sources = [
        create_df(spark, "passenger_tickets", [("1", None, 1.0)]),
        create_df(spark, "passenger_demographics", [("2", "Waiting")]),
        create_df(spark, "passenger_outcomes", []),
    ]
    tickets = {
        timestamp_at(5): "1,,2,,,,",
        timestamp_at(5 + 1 / 60e6): "1,,3,,,,",
        timestamp_at(6): "2,,4,,,,",
    }
    lines = create_df(
        spark,
        "csv_lines",
        [
            (file_id, 2, "tickets", *line)
            for file_id, line in enumerate(tickets.items())
        ],
    )
    lookup_rows = [
        (key, minute, timestamp_at(minute)) for key in "12" for minute in (4, 5, 6)
    ]
    lookups = create_df(
        spark, "passenger_id string, minute int, scored_at timestamp", lookup_rows
    )
    result = features_as_of(lookups, "scored_at", sources, lines)
    assert_same_rows(
        result.select("passenger_id", "minute", "found", "fare", "full_name"),
        [
            *[
                ("1", minute, True, fare, None)
                for minute, fare in ((4, 1.0), (5, 2.0), (6, 3.0))
            ],
            *[("2", minute, False, None, None) for minute in (4, 5)],
            ("2", 6, True, 4.0, "Waiting"),
        ],
    )
