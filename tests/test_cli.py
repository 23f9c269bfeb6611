"""End-to-end CLI tests using CSV files on disk. All passenger data is synthetic."""

import pytest

from purser.cli import main
from purser.schemas import (
    DEMOGRAPHICS,
    FEATURE_TABLE,
    OUTCOMES,
    PREDICTIONS_TABLE,
    TICKETS,
)
from purser.streaming import deliveries
from tests.support import to_sorted_rows


@pytest.fixture
def deliver(tmp_path):
    def write_csv(feed, filename, lines):
        (tmp_path / feed.name).mkdir(exist_ok=True)
        (tmp_path / feed.name / filename).write_text(
            "\n".join([feed.header, *lines]) + "\n"
        )

    ids = range(40)
    write_csv(
        TICKETS,
        "first.csv",
        [f"{i},KV {i},{i}.5,,H,{i % 3 + 1},0" for i in ids] + ["too,few"],
    )
    write_csv(
        DEMOGRAPHICS,
        "first.csv",
        [f'{i},"Vor, Dr. Zel",{"female" if i % 2 else "male"},30,0' for i in ids],
    )
    write_csv(OUTCOMES, "first.csv", [f"{i},{i % 2}" for i in ids])
    return write_csv


@pytest.fixture
def run(warehouse, tmp_path):
    feed_args = " ".join(
        f"--{name} {tmp_path / name}"
        for name in ("tickets", "demographics", "outcomes")
    )
    return lambda command: main(
        ["--warehouse", warehouse.root, *command.format(feeds=feed_args).split()]
    )


def test_held_version_is_promoted_only_after_challenge(deliver, run, warehouse):
    run("build-features {feeds}")
    run("train --run-key monday --trees 1 --depth 1 --pipeline --hold")
    assert not warehouse.exists("stage_events")
    run("challenge --run-key tuesday --min-lead 1.64")
    events = warehouse.read("stage_events").select(
        "version_no", "stage", "outcome", "candidate_score"
    )
    assert to_sorted_rows(events) == [(1, "Production", "first", 1.0)]


def test_end_to_end_from_csv_files_to_daily_predictions(
    deliver, run, warehouse, capsys
):
    run("build-features {feeds}")
    quarantine = warehouse.read(f"{FEATURE_TABLE}_rejected_lines")
    assert to_sorted_rows(quarantine.select("line_no", "reason")) == [
        (42, "field_count")
    ]
    run("train --run-key monday --trees 2 --depth 2")
    run("score --check")
    assert "version 1 of survival_main" in capsys.readouterr().out
    assert (
        warehouse.read(PREDICTIONS_TABLE).filter("predictions = survived").count() == 40
    )

    run("train-and-score {feeds} --run-key tuesday --trees 1 --depth 1")
    run("score-day --date 2025-07-01")
    run("catch-up --first 2025-07-01 --last 2025-07-02")
    assert to_sorted_rows(
        warehouse.read("prediction_history").groupBy("version_no").count()
    ) == [(2, 40)]


def test_trains_other_model_types_and_exports(
    deliver, run, warehouse, tmp_path, capsys
):
    run("build-features {feeds}")
    small_model_args = "--trees 1 --depth 1"
    for i, command in enumerate(
        ["train --pipeline", "train --target-encode ticket_chars", "train", "add-trees"]
    ):
        run(f"{command} --run-key {i} {small_model_args}")
    run(f"export {tmp_path / 'exported'}")
    run(
        f"train-multiclass --label pclass --classes 1 2 3 --numeric fare {small_model_args}"
    )
    output = capsys.readouterr().out
    assert "Exported version 4 of survival_main" in output and "f1_testing':" in output


def test_loads_multiline_csv_and_builds_bucketed_tables(
    spark, deliver, run, warehouse, small_tables
):
    deliver(DEMOGRAPHICS, "second.csv", ['40,"Vor,', 'Zel",male,3,0'])
    run("load-csv {feeds}")
    assert (
        warehouse.read("loaded_demographics")
        .filter("passenger_id = '40'")
        .first()
        .full_name
        == "Vor,\nZel"
    )
    deliver(TICKETS, "second.csv", ["40,,1,,,,"])
    run("build-features {feeds} --multiline")
    assert (
        warehouse.read(FEATURE_TABLE).filter("passenger_id = '40'").first().full_name
        == "Vor,\nZel"
    )
    run(
        f"--snapshot {small_tables} build-bucketed in_buckets --buckets 3 --loaded {small_tables} --score"
    )
    assert (
        spark.table(f"in_buckets.{PREDICTIONS_TABLE}").count()
        == spark.table(f"in_buckets.{FEATURE_TABLE}").count()
    )
    assert (
        spark.table(f"in_buckets.{FEATURE_TABLE}").count()
        >= spark.table("in_buckets.tickets").count()
        > 0
    )


def test_follow_ingests_only_new_files(deliver, run, warehouse):
    run("follow {feeds}")
    deliver(TICKETS, "second.csv", ["0,RB 1,99,,V,1,0", "40,,1,,,,"])
    run("follow {feeds}")
    features = deliveries.get_features_table(warehouse).read()
    assert features.count() == 41 and warehouse.read("delivered_tickets").count() == 42
    assert to_sorted_rows(
        features.filter("passenger_id = '0'").select("fare", "sex")
    ) == [(99.0, "male")]


def test_refresh_upserts_and_rescores(deliver, run, warehouse, small_tables):
    run(f"query build_feature_table {small_tables} --into {FEATURE_TABLE}")
    deliver(TICKETS, "second.csv", ["newcomer,RB 1,99,,V,1,0"])
    run(
        f"--snapshot {small_tables} refresh {{feeds}} --loaded {small_tables} --run-key monday --threshold 1000"
    )
    assert (
        warehouse.read(PREDICTIONS_TABLE).filter("passenger_id = 'newcomer'").count()
        == 1
    )


def test_query_writes_result_to_table(run, warehouse, small_tables):
    run(f"query source_key_audit {small_tables} --into audit")
    assert warehouse.read("audit").count() == 3


def test_promote_and_roll_back_with_catalog_backed_registry(
    spark, run, small_tables, tmp_path
):
    (tmp_path / "settings.txt").write_text(
        f"--snapshot\n{small_tables}\n--database\noperations\n"
    )
    run(f"@{tmp_path / 'settings.txt'} promote --backlog --run-key outage")
    run(f"@{tmp_path / 'settings.txt'} roll-back --run-key incident")
    events = spark.table("operations.stage_events")
    assert events.filter("outcome = 'promoted'").count() > 0
    rolled_back = events.filter("description LIKE '%rollback%'").select(
        "model_name", "stage"
    )
    assert to_sorted_rows(rolled_back) == [
        ("survival_main", "Archived"),
        ("survival_main", "Production"),
    ]
