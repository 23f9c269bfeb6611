"""Tests for parsing delivered CSV lines into typed rows. The malformed lines are synthetic."""

import csv

from purser.operators.csv_records import (
    build_delivery_report,
    parse_feed_tables,
    get_rejected_lines,
)
from purser.plans.features import create_features_from_folders
from purser.queries.features_sql import DELIVERED_FEATURE_ROWS
from purser.schemas import DEMOGRAPHICS, OUTCOMES, PASSENGER_FEEDS
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    create_df,
    to_sorted_rows,
    run_sql,
)


def create_csv_lines_df(spark, feed, lines):
    return create_df(
        spark,
        "csv_lines",
        [
            (1, line_no, feed, timestamp_at(0), text)
            for line_no, text in enumerate(["any header", *lines], 1)
        ],
    )


def test_valid_lines_are_parsed_to_exact_typed_values(spark):
    long_name = 'a""' * 20_000
    valid_cases = {
        '7,"Vor, Miss. Bo (""Bee"")",female,0.5,1': (
            "7",
            'Vor, Miss. Bo ("Bee")',
            "female",
            0.5,
            "1",
        ),
        ' 7 ,NA,"",NaN,': (" 7 ", "NA", None, NAN, None),
        '"08","""",\\,"-3",","': ("08", '"', "\\", -3.0, ","),
        ",,,,": (None,) * 5,
        f'9,"{long_name}",,"",#': ("9", 'a"' * 20_000, None, None, "#"),
    }
    lines = create_csv_lines_df(spark, "demographics", [*valid_cases, ""])
    assert_same_rows(
        parse_feed_tables(lines, [DEMOGRAPHICS])[0], list(valid_cases.values())
    )
    assert get_rejected_lines(lines).isEmpty()


def test_malformed_lines_are_rejected_with_first_matching_reason(spark):
    malformed_cases = {
        '1,"1': "quoting",
        '1"a",1': "quoting",
        '"a" ,1,1': "quoting",
        '""",1': "quoting",
        " ": "field_count",
        "1,x,": "field_count",
        '"1,1"': "field_count",
        "PassengerId,Survived": "number",
        "1,1.0": "number",
        "1, 1": "number",
        "1,+1": "number",
        "1,٣": "number",
        "1,1234567890": "number",
    }
    lines = create_csv_lines_df(spark, "outcomes", list(malformed_cases)).union(
        create_csv_lines_df(spark, "Outcomes", ["1,1"])
    )
    assert_same_rows(
        get_rejected_lines(lines).select("line_text", "reason"),
        [*malformed_cases.items(), ("1,1", "feed")],
    )
    assert parse_feed_tables(lines, [OUTCOMES])[0].isEmpty()


def test_files_are_duplicates_only_with_same_lines_in_same_order(spark):
    header = OUTCOMES.header
    files = {
        5: [header, "1,1", "2,0"],
        3: [header, "1,1", "2,0"],
        4: [header, "2,0", "1,1"],
        6: [header.lower(), "", "x"],
        7: [header],
    }
    rows = [
        (file_id, line_no, "outcomes", timestamp_at(file_id), text)
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    assert_same_rows(
        build_delivery_report(create_df(spark, "csv_lines", rows)).drop("feed"),
        [
            (3, 0, 2, 0, True, 3),
            (4, 0, 2, 0, True, 4),
            (5, 0, 2, 0, True, 3),
            (6, 1, 0, 1, False, 6),
            (7, 0, 0, 0, True, 7),
        ],
    )


def test_features_from_csv_files_match_features_from_lines_table(
    small_tables, warehouse, tmp_path
):
    files_sql = "SELECT feed, file_id, string_agg(line_text || chr(10), '' ORDER BY line_no) FROM csv_lines GROUP BY ALL"
    for feed, file_id, text in to_sorted_rows(run_sql(files_sql, small_tables)):
        (tmp_path / feed).mkdir(exist_ok=True)
        (tmp_path / feed / f"{file_id}.csv").write_text(text, encoding="utf-8")
    features = create_features_from_folders(
        warehouse, {feed.name: tmp_path / feed.name for feed in PASSENGER_FEEDS}
    )
    assert_matches_sql(features, DELIVERED_FEATURE_ROWS, small_tables)
