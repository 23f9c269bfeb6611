"""Deterministic random splits of exact size, independent of row order and partitioning.

Each row gets a random sort key: a seeded hash of its values and its sequence number among duplicates.
A split then only needs the sort key at a given rank, which a few histogram passes find without a global sort.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from purser.operators.ordered import over_earlier_stored_rows, sum_aggregate
from purser.operators.skew import skew_aware_join
from purser.session import get_shuffle_partitions
from purser.sources.scratch import materialize

SEED = 123
SORT_KEY_COLUMN = "_ticket"
_COPIES_PER_TASK = 100_000
_HISTOGRAM_BITS = 12


def holdout_split(
    df: DataFrame,
    test_fraction: float = 0.25,
    seed: int = SEED,
    drawn_on: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``split_name``: 'testing' on exactly ``ceil(test_fraction * n)`` rows, 'training' on the rest.

    If ``drawn_on`` is given, only those columns determine the split, and the others are passed through.
    """
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test fraction must lie between 0 and 1; got {test_fraction}"
        )
    keyed_df, n_rows = add_random_sort_keys(df, seed, drawn_on)
    split_no = _split_number(
        keyed_df, n_rows, [math.ceil(Fraction(str(test_fraction)) * n_rows)]
    )
    return keyed_df.withColumn(
        "split_name", when(split_no == 1, "testing").otherwise("training")
    ).drop(SORT_KEY_COLUMN)


def assign_folds(df: DataFrame, n_folds: int = 4, seed: int = SEED) -> DataFrame:
    """Add ``fold_no`` from 1 to ``n_folds``. Fold sizes differ by at most one row."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds; got {n_folds}")
    keyed_df, n_rows = add_random_sort_keys(df, seed)
    ends = [n_rows * fold // n_folds for fold in range(1, n_folds)]
    return keyed_df.withColumn("fold_no", _split_number(keyed_df, n_rows, ends)).drop(
        SORT_KEY_COLUMN
    )


def add_random_sort_keys(
    df: DataFrame, seed: int, drawn_on: Sequence[str] | None = None
) -> tuple[DataFrame, int]:
    """Return the DataFrame with ``SORT_KEY_COLUMN`` added, and its row count."""
    columns = list(drawn_on or df.columns)

    def build_sort_key(copy_no: Column | str) -> Column:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        return xxhash64(
            lit(seed), *columns, *[isnull(column) for column in columns], copy_no
        ).alias(SORT_KEY_COLUMN)

    if set(columns) >= set(df.columns):
        return _materialize_sort_keys(df, build_sort_key)
    # Passthrough columns make a shuffle expensive, so first find the few duplicates by hashing every row as copy 1.
    # Unique rows keep that sort key, which is materialized so that later scans read only the columns they need.
    keyed_df = df.select(*df.columns, build_sort_key(lit(1).cast("bigint")))
    duplicate_keys_df = materialize(
        keyed_df.groupBy(SORT_KEY_COLUMN)
        .agg(count("*").alias("_n_alike"))
        .filter("_n_alike > 1")
    )
    flagged_df = materialize(
        skew_aware_join(keyed_df, duplicate_keys_df, [SORT_KEY_COLUMN])
    )
    duplicates_df = _number_duplicates(
        flagged_df.filter("_n_alike IS NOT NULL").select(*df.columns), columns
    )
    duplicates_df = duplicates_df.select(*df.columns, build_sort_key("_copy"))
    return (
        flagged_df.filter("_n_alike IS NULL")
        .select(*keyed_df.columns)
        .union(duplicates_df),
        flagged_df.count(),
    )


def _materialize_sort_keys(
    df: DataFrame, build_sort_key: Callable[[str], Column]
) -> tuple[DataFrame, int]:
    """Add sort keys hashed from all columns, materializing them so that a rank search reads no other column."""
    counts_df = df.groupBy(*df.columns).agg(count("*").alias("_last"))
    copy_numbers = sequence(
        lit(1).cast("bigint"), least("_last", lit(_COPIES_PER_TASK))
    )
    overflow_count = when(
        col("_copy") == _COPIES_PER_TASK, col("_last") - _COPIES_PER_TASK
    ).alias("_n_more")
    numbered_df = counts_df.withColumn("_copy", explode(copy_numbers))
    keyed_df = materialize(
        numbered_df.select(*df.columns, build_sort_key("_copy"), overflow_count)
    )
    n_rows, n_overflow = keyed_df.agg(count("*"), F.sum("_n_more")).first()
    if not n_overflow:
        return keyed_df.drop("_n_more"), n_rows
    bounds = {
        "_first": lit(_COPIES_PER_TASK + 1).cast("bigint"),
        "_last": col("_n_more") + _COPIES_PER_TASK,
    }
    overflow_df = _explode_duplicates(
        keyed_df.filter("_n_more > 0").withColumns(bounds), n_overflow
    ).select(*df.columns, build_sort_key("_copy"))
    return keyed_df.drop("_n_more").union(overflow_df), n_rows + n_overflow


def _number_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``_copy``, a 1-based row number among rows equal on ``columns``, a proper subset of ``df.columns``."""
    counts_df = materialize(df.groupBy(*df.columns).agg(count("*").alias("_last")))
    ranges_df = counts_df.withColumn("_first", lit(1).cast("bigint"))
    # Rows that differ only in passthrough columns are numbered consecutively, like exact duplicates.
    passthrough_columns = [column for column in df.columns if column not in columns]
    offsets_df = over_earlier_stored_rows(
        ranges_df, columns, passthrough_columns, _before=sum_aggregate(col("_last"))
    ).fillna({"_before": 0})
    ranges_df = materialize(
        offsets_df.withColumns(
            {bound: col(bound) + col("_before") for bound in ("_first", "_last")}
        )
    )
    return _explode_duplicates(ranges_df, counts_df.agg(F.max("_last")).first()[0] or 0)


def _explode_duplicates(ranges_df: DataFrame, max_length: int) -> DataFrame:
    """Emit one row per ``_copy`` from ``_first`` to ``_last``, splitting long ranges across several tasks."""
    if max_length > _COPIES_PER_TASK:
        is_oversized = col("_last") - col("_first") >= _COPIES_PER_TASK
        chunks_df = (
            ranges_df.filter(is_oversized)
            .withColumn(
                "_first",
                explode(
                    sequence("_first", "_last", lit(_COPIES_PER_TASK).cast("bigint"))
                ),
            )
            .withColumn("_last", least("_last", col("_first") + (_COPIES_PER_TASK - 1)))
            .repartition(get_shuffle_partitions(ranges_df.sparkSession), "_first")
        )
        ranges_df = ranges_df.filter(~is_oversized).unionByName(chunks_df)
    return ranges_df.withColumn("_copy", explode(sequence("_first", "_last")))


def _split_number(keyed_df: DataFrame, n_rows: int, ends: Sequence[int]) -> Column:
    """Return each row's 1-based split number, given the ascending ranks at which the splits end."""
    ranks = [rank for rank in ends if rank]
    boundaries = (
        _sort_keys_at_ranks(keyed_df.select(SORT_KEY_COLUMN), n_rows, ranks)
        if ranks
        else []
    )
    n_empty = len(ends) - len(ranks)
    return sum(
        ((col(SORT_KEY_COLUMN) > boundary).cast("int") for boundary in boundaries),
        lit(1 + n_empty),
    )


def _sort_keys_at_ranks(
    sort_keys_df: DataFrame, n_rows: int, ranks: Sequence[int]
) -> list[int]:
    """Return the sort keys at ascending 1-based ranks. Each scan narrows every search to one of 4,096 buckets."""
    for shift in range(64 - _HISTOGRAM_BITS, 0, -_HISTOGRAM_BITS):
        if n_rows <= len(ranks) * 2**_HISTOGRAM_BITS:
            break
        prefix = shiftright(SORT_KEY_COLUMN, shift)
        buckets, next_ranks, offset, n_rows = [], [], 0, 0
        for bucket, size in sorted(sort_keys_df.groupBy(prefix).count().collect()):
            if ranks_in_bucket := [
                rank - offset for rank in ranks if offset < rank <= offset + size
            ]:
                buckets.append(bucket)
                next_ranks += [n_rows + rank for rank in ranks_in_bucket]
                n_rows += size
            offset += size
        sort_keys_df, ranks = sort_keys_df.filter(prefix.isin(buckets)), next_ranks
    sorted_rows = sort_keys_df.orderBy(SORT_KEY_COLUMN).take(ranks[-1])
    return [sorted_rows[rank - 1][0] for rank in ranks]
