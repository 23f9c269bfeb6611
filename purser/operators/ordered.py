"""Running aggregates over ordered groups, including skewed groups too large for a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from purser.operators.skew import fits_in_one_task, hot_values
from purser.session import get_shuffle_partitions
from purser.sources.scratch import materialize

_BLOCK = "_block"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of ``value`` whose partial results can be merged. A null result represents no rows."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def max_aggregate(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, greatest)


def sum_aggregate(value: Column) -> MergeableAggregate:
    return MergeableAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def _preceding_rows_window(by: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def over_earlier_rows_of_small_groups(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    **totals: MergeableAggregate
) -> DataFrame:
    """Compute ``over_earlier_rows`` with a plain window, for groups known to fit in one task."""
    window = _preceding_rows_window(by, order)
    return rows.withColumns(
        {name: agg.aggregate(agg.value).over(window) for name, agg in totals.items()}
    )


def over_earlier_rows(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    **totals: MergeableAggregate
) -> DataFrame:
    """Add a column for each aggregate in ``totals``, computed over the group's preceding rows in ``order``.

    Equivalent to a window from the start of the group to the previous row. Large inputs are first
    range-partitioned by (group, order). Each partition is windowed independently, and the result is
    merged with the aggregate of the preceding partitions.
    """
    if fits_in_one_task(rows):
        return over_earlier_rows_of_small_groups(rows, by, order, **totals)

    # Range boundaries are resampled on every execution, so materialize the partitions before reusing them.
    partitioned_df = materialize(
        rows.repartitionByRange(*by, *order).withColumn(_BLOCK, spark_partition_id())
    )
    prefix_window = _preceding_rows_window(by, [_BLOCK])
    prefix_cols = [
        agg.aggregate(col(name)).over(prefix_window).alias(name)
        for name, agg in totals.items()
    ]
    # Only a partition's first group can start in an earlier partition, so this has at most one row per partition.
    prefix_df = (
        partitioned_df.groupBy(*by, _BLOCK)
        .agg(*[agg.aggregate(agg.value).alias(name) for name, agg in totals.items()])
        .withColumns({"_place": struct(*by, _BLOCK), "_carried": struct(*prefix_cols)})
        .withColumn("_n_before", count("*").over(prefix_window))
        .filter("_n_before > 0")
        .select("_place", "_carried")
    )
    repartitioned_df = partitioned_df.repartitionById(
        get_shuffle_partitions(rows.sparkSession), _BLOCK
    )
    return (
        over_earlier_rows_of_small_groups(
            repartitioned_df, [*by, _BLOCK], order, **totals
        )
        .withColumn("_place", struct(*by, _BLOCK))
        .join(broadcast(prefix_df), "_place", "left")
        .withColumns(
            {
                name: agg.merge(col(name), col("_carried")[name])
                for name, agg in totals.items()
            }
        )
        .select(*rows.columns, *totals)
    )


def over_earlier_stored_rows(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    **totals: MergeableAggregate
) -> DataFrame:
    """Compute ``over_earlier_rows`` for input that is cheaper to rescan than to shuffle.

    Hot keys are detected with a sketch, and only their groups are range-partitioned. The rest are shuffled once.
    """
    key_hash = xxhash64(*by)
    hot_hashes = [] if fits_in_one_task(rows) else list(hot_values(rows, key_hash))
    non_skewed_df = over_earlier_rows_of_small_groups(
        rows.filter(~key_hash.isin(hot_hashes)), by, order, **totals
    )
    return (
        non_skewed_df.union(
            over_earlier_rows(
                rows.filter(key_hash.isin(hot_hashes)), by, order, **totals
            )
        )
        if hot_hashes
        else non_skewed_df
    )


def add_row_numbers(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group."""
    counted_df = over_earlier_rows(
        rows, by, order, **{output_col: sum_aggregate(lit(1))}
    )
    return counted_df.withColumn(output_col, coalesce(col(output_col), lit(0)) + 1)
