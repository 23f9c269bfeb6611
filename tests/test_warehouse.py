from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from purser.sources.keyed_table import KeyedTable
from purser.sources.scratch import materialize, scratch_folder, scratch_scope
from purser.sources.warehouse import Warehouse
from tests.support import assert_same_rows, create_df, to_sorted_rows

SPARK_JOB_ERRORS = (PySparkException, Py4JJavaError)


def create_partially_failing_df(spark):
    """Create a DataFrame whose second task fails after the first has written its file."""
    return spark.range(0, 4, numPartitions=2).selectExpr(
        "if(id < 3, id, raise_error('stop')) AS id"
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_overwrite_replaces_rows_and_can_read_from_target_table(
    spark, tmp_path, file_format
):
    warehouse = Warehouse(spark, tmp_path, file_format=file_format)
    warehouse.overwrite(spark.range(3), "numbers")
    for _ in range(2):
        warehouse.overwrite(
            warehouse.read("numbers").filter("id > 0").selectExpr("id - 1 AS id"),
            "numbers",
        )
    assert to_sorted_rows(
        Warehouse(spark.newSession(), tmp_path, file_format=file_format).read("numbers")
    ) == [(0,)]


def test_failed_overwrite_preserves_existing_table(spark, warehouse):
    warehouse.overwrite(spark.range(7, 8), "numbers")
    with pytest.raises(SPARK_JOB_ERRORS):
        warehouse.overwrite(create_partially_failing_df(spark), "numbers")
    assert to_sorted_rows(warehouse.read("numbers")) == [(7,)]
    warehouse.overwrite(spark.range(1), "numbers")
    assert to_sorted_rows(warehouse.read("numbers")) == [(0,)]


def test_append_is_atomic_and_idempotent_per_commit_key(spark, warehouse):
    warehouse.append(spark.range(7, 8), "ledger", "first")
    with pytest.raises(SPARK_JOB_ERRORS):
        warehouse.append(create_partially_failing_df(spark), "ledger", "second")
    assert not warehouse.has_commit("ledger", "second")
    for _ in range(2):
        warehouse.append(spark.range(2), "ledger", "second")
    assert to_sorted_rows(warehouse.read("ledger").select("id")) == [(0,), (1,), (7,)]
    assert to_sorted_rows(warehouse.read_commit("ledger", "first")) == [(7,)]
    with pytest.raises(ValueError, match="holds"):
        warehouse.append(spark.range(1).selectExpr("'text' AS id"), "ledger")


def test_tables_are_registered_in_catalog(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "it's here", database="published")
    for start in (0, 5):
        warehouse.overwrite(spark.range(start, start + 1), "numbers")
        warehouse.append(spark.range(start, start + 1), "ledger")
    assert (
        to_sorted_rows(spark.table("published.numbers"))
        == to_sorted_rows(warehouse.read("published.numbers"))
        == [(5,)]
    )
    assert to_sorted_rows(spark.sql("SELECT id FROM published.ledger")) == [(0,), (5,)]


def test_overwrite_refuses_to_drop_managed_table(spark, tmp_path):
    spark.range(1).write.saveAsTable("default.owned_elsewhere")
    with pytest.raises(ValueError, match="of its own"):
        Warehouse(spark, tmp_path, database="default").overwrite(
            spark.range(5), "owned_elsewhere"
        )
    assert spark.table("default.owned_elsewhere").count() == 1


def test_rejects_path_traversal_in_table_name(spark, warehouse):
    with pytest.raises(ValueError, match="name"):
        warehouse.overwrite(spark.range(1), "../elsewhere")


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, tmp_path):
    table = KeyedTable(
        Warehouse(spark, tmp_path, database="published"),
        "latest",
        ["key"],
        max_revisions=2,
    )
    expected = {}
    for changes in [
        {},
        {"a": 1, "b": 1},
        {"b": None},
        {},
        {"b": 3, "c": 3},
        {"a": 4},
        {"c": 5},
    ]:
        table.upsert(
            create_df(
                spark,
                "value int, key string",
                [(value, key) for key, value in changes.items()],
            )
        )
        expected |= changes
        assert_same_rows(table.read(), list(expected.items()))
    assert_same_rows(spark.table("published.latest"), list(expected.items()))
    assert len(table.warehouse.partitions("latest_changes")) <= 3


def test_scratch_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    unscoped_dir = scratch_folder(spark)
    with scratch_scope():
        files = materialize(spark.range(3)).inputFiles()
        scoped_dir = scratch_folder(spark)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in [unscoped_dir, *files]
    )
    assert Path(unscoped_dir).exists() and not Path(scoped_dir).exists()


def test_revisions_replace_rows_by_key_before_and_after_compaction(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, "revised")
    schema = "id int, value string"
    rows = [(key, "old") for key in (None, 1, 1, *range(2, 9))]
    warehouse.overwrite(create_df(spark, schema, rows), "things")
    for revision, expected_table_type in [
        ([(1, "a"), (20, "a"), (20, "a")], "VIEW"),
        ([], "VIEW"),
        ([(20, "b")], "VIEW"),
        ([(2, "c"), (3, "c")], "EXTERNAL"),
        ([(key, "d") for key in range(2, 9)], "EXTERNAL"),
    ]:
        warehouse.revise(create_df(spark, schema, revision), "things", "id")
        rows = [row for row in rows if row[0] not in dict(revision)] + revision
        assert (
            to_sorted_rows(warehouse.read("things"))
            == to_sorted_rows(spark.table("revised.things"))
            == to_sorted_rows(rows)
        )
        assert spark.catalog.getTable("revised.things").tableType == expected_table_type
