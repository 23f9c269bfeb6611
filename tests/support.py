"""Test helpers for building small tables and comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from purser.operators.model import TreeModel
from purser.schemas import TABLE_SCHEMAS
from purser.sources.datasets import Dataset, create_small_df
from purser.sources.registry import Registry
from purser.sources.warehouse import Warehouse

NAN = float("nan")


def timestamp_at(minutes: float) -> datetime:
    return datetime(2025, 6, 2, tzinfo=UTC) + timedelta(minutes=minutes)


def _normalize_schema_and_rows(schema: str, rows) -> tuple[StructType, list[dict]]:
    struct = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    return struct, [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]


def create_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts, given a DDL schema or declared table name; omitted values are null."""
    struct, records = _normalize_schema_and_rows(schema, rows)
    return create_small_df(spark, records, struct)


def write_table(folder: Path, table: str, rows, part: str = "part") -> None:
    """Write the rows as a Parquet part file of a declared table in a dataset folder."""
    struct, records = _normalize_schema_and_rows(table, rows)
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(struct)),
        table_dir / f"{part}.parquet",
    )


@contextmanager
def side_by_side(actions: dict):
    """Run the actions concurrently and yield their futures by key; small queries mostly wait on the scheduler."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {key: pool.submit(action) for key, action in actions.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(sql: str, folder) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 2, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, round(value, 6))
    return (0, 0) if value is None else (2, value)


def _values_match(first, second) -> bool:
    if isinstance(first, list | tuple) and isinstance(second, list | tuple):
        return len(first) == len(second) and all(map(_values_match, first, second))
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-10, abs_tol=1e-12) or (
            math.isnan(first) and math.isnan(second)
        )
    return first == second


def to_sorted_rows(table: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = (
        zip(*(column.to_pylist() for column in table.columns))
        if isinstance(table, pa.Table)
        else map(tuple, table)
    )
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, treating NaNs as equal and comparing doubles with a tolerance."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, folder) -> None:
    expected = run_sql(sql, folder)
    assert (
        result.columns == expected.column_names
    ), f"got {result.columns}, expected {expected.column_names}"
    assert_same_rows(result, expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def create_snapshot_registry(spark, folder: Path, tables: dict[str, list]) -> Registry:
    """Create a registry in a new warehouse, with the given tables as its historical snapshot."""
    for table, rows in tables.items():
        write_table(folder / "snapshot", table, rows)
    return Registry(
        Warehouse(spark, folder / "warehouse"), Dataset(spark, folder / "snapshot")
    )


@contextmanager
def stop_at(registry: Registry, table: str):
    """Interrupt the enclosed job just before it appends to ``table``, and fail if it never gets that far."""
    original_append = registry.warehouse.append

    def failing_append(df, name, key):
        if name == table:
            raise InterruptedError(table)
        original_append(df, name, key)

    with patch.object(registry.warehouse, "append", failing_append), pytest.raises(
        InterruptedError
    ):
        yield


def make_constant_model(run_id: str, margin: float) -> dict:
    """Return an artifact row for a single-leaf model that gives every passenger the same margin."""
    leaf = {"tree_no": 1, "node_no": 1, "leaf_value": margin}
    return {"run_id": run_id, "age_fill": 0.0, "fare_fill": 0.0, "nodes": [leaf]}


def reference_margin(model: TreeModel, row: dict) -> float:
    """Compute a row's margin by traversing each tree in plain Python."""
    margin = 0.0
    for tree in model.trees.values():
        node_no = 1
        while (node := tree[node_no]).feature:
            value = row[node.feature]
            if node.category is not None:
                goes_right = ("missing" if value is None else value) == node.category
            else:
                is_missing = value is None or math.isnan(float(value))
                goes_right = (
                    model.fills.get(node.feature, 0) if is_missing else float(value)
                ) >= node.threshold
            node_no = 2 * node_no + goes_right
        margin += node.leaf_value
    return margin
