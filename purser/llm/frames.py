"""DataFrame helpers for joining results computed on ids and hashes back to their source rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    min_by,
    sha2,
    struct,
    to_json,
    transform,
    xxhash64,
)

from purser.sources.scratch import materialize

# About 100 MB as a hash table on each executor.
MAX_BROADCAST_IDS = 4_000_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, fields: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Evaluate an expensive expression once per row and add the columns derived from it."""
    name = unique_column_name(df, "_value")
    return df.withColumn(name, value).withColumns(fields(col(name))).drop(name)


def join_lookup(
    df: DataFrame,
    key: Column,
    table: DataFrame,
    fields: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join a lookup table on ``key`` and add columns derived from the matching row, or from null if unmatched.

    A struct join key is null-safe in its fields. ``table`` must be materialized and have at most one row per key:
    both join inputs then come directly from a shuffle, so adaptive query execution can split skewed keys.
    """
    left_key, right_key, match_col = (
        unique_column_name(df, name) for name in ("_own_key", "_table_key", "_found")
    )
    lookup_df = table.select(
        col("key").alias(right_key), struct(*table.drop("key").columns).alias(match_col)
    )
    joined_df = df.withColumn(left_key, key).join(
        lookup_df, col(left_key) == col(right_key), "left"
    )
    return joined_df.withColumns(fields(col(match_col))).drop(
        left_key, right_key, match_col
    )


def filter_by_ids(df: DataFrame, table: DataFrame, column: str = "doc_id") -> DataFrame:
    """Semi join ``df`` to a materialized table of distinct ids, broadcast when small enough to avoid a shuffle."""
    ids = table.select(column)
    return df.join(
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, column, "semi"
    )


def deduplicate_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Deterministically keep one row per ``doc_id`` and ``text``.

    ``ids`` is a cheap source of every row's id, including duplicates. Only rows with a duplicate id are
    aggregated, and each task combines its duplicates map-side before the shuffle.
    """
    duplicate_ids = materialize(
        ids.groupBy(struct("doc_id").alias("key")).count().filter("count > 1")
    )
    if duplicate_ids.isEmpty():
        return docs
    is_unique_col = unique_column_name(docs, "_is_single")
    row = struct(*docs.columns)
    flagged_df = join_lookup(
        docs,
        struct("doc_id"),
        duplicate_ids,
        lambda match: {is_unique_col: match.isNull()},
    )
    duplicate_groups = flagged_df.filter(~col(is_unique_col)).groupBy(
        "doc_id", sha2("text", 256)
    )
    deduplicated_df = duplicate_groups.agg(
        min_by(row, xxhash64(to_json(row))).alias("row")
    ).select("row.*")
    return (
        flagged_df.filter(is_unique_col)
        .drop(is_unique_col)
        .unionByName(deduplicated_df)
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` as a single expression that evaluates ``value`` only once, even inside lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator to ``doc_id`` and ``text``, and return its rows with only the input columns.

    All other columns are temporarily renamed so the operator's output columns cannot overwrite them.
    """
    temp_names = [
        name if name in ("doc_id", "text") else f"_column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return operator(docs.toDF(*temp_names)).select(*temp_names).toDF(*docs.columns)
