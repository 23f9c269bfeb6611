"""Skew-aware joins for data in which a single key holds a large share of the rows.

Adaptive query execution splits a skewed partition only when both sides of a join come directly from a
shuffle, and never on the right side of a left join. These joins detect hot keys up front, salt their
rows across several tasks and replicate the matching rows for each salt. Other keys are joined as usual,
and the result always equals that of the unsalted join.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    ifnull,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from purser.session import run_concurrently, get_shuffle_partitions

_SALT_COLUMN = "_salt"
_MIN_TRACKED_KEYS = 4096
_MAX_TRACKED_KEYS = 1_000_000
_SKETCH_MERGE_TASKS = 512
_MIN_REPORTED_KEYS = 256
# The join output row count above which a key is salted, and the target number of output rows per salt.
_MAX_ROWS_PER_KEY = 1_000_000
_ROWS_PER_SALT = 250_000


def _broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimated_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _input_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_estimated_bytes(leaves.apply(i)) for i in range(leaves.size()))


def fits_in_one_task(rows: DataFrame) -> bool:
    """Return whether the total size of the DataFrame's inputs is within the session's broadcast threshold."""
    return _input_bytes(rows) <= _broadcast_threshold(rows)


def _will_be_broadcast(rows: DataFrame) -> bool:
    return _estimated_bytes(
        rows._jdf.queryExecution().optimizedPlan()
    ) <= _broadcast_threshold(rows)


def frequent_items(rows: DataFrame, n_items: int, n_tracked: int) -> DataFrame:
    """Return each column's most frequent values as ``column_name``, ``item``, ``count`` and ``n_rows``.

    All columns must have the same type, and null counts as a regular item. The error in each count is
    less than 3 / ``n_tracked`` of the total rows. Sketches are merged in two stages so that no single
    task has to read all of them.
    """
    sketches = [
        expr(f"approx_top_k_accumulate(`{name}`, {n_tracked})").alias(name)
        for name in rows.columns
    ]
    return (
        rows.withColumn(_SALT_COLUMN, spark_partition_id() % _SKETCH_MERGE_TASKS)
        .groupBy(_SALT_COLUMN)
        .agg(count("*").alias("n_rows"), *sketches)
        .unpivot("n_rows", rows.columns, "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            expr(f"approx_top_k_combine(sketch, {n_tracked}) AS sketch"),
        )
        .select(
            "column_name",
            inline(expr(f"approx_top_k_estimate(sketch, {n_items})")),
            "n_rows",
        )
    )


def hot_values(rows: DataFrame, value: Column) -> dict[object, int]:
    """Return the salt count for each value that would overload a shuffle partition.

    A value is hot if its rows exceed both the average partition size and the broadcast threshold. There are
    therefore fewer hot values than partitions, and the sketch size scales with the partition count to detect them.
    """
    return _select_hot_keys(rows, _collect_frequent_values(rows, value))


def _collect_frequent_values(rows: DataFrame, value: Column) -> list[Row]:
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    n_tracked = min(max(16 * n_partitions, _MIN_TRACKED_KEYS), _MAX_TRACKED_KEYS)
    n_items = min(max(n_partitions, _MIN_REPORTED_KEYS), n_tracked)
    return frequent_items(
        rows.select(value.alias("value")), n_items, n_tracked
    ).collect()


def _select_hot_keys(rows: DataFrame, frequent: Sequence[Row]) -> dict[object, int]:
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    n_bytes = _input_bytes(rows)
    shares = [(row.item, row["count"] / row.n_rows) for row in frequent]
    threshold = max(n_bytes / n_partitions, _broadcast_threshold(rows))
    return {
        item: 2 ** math.ceil(math.log2(2 * n_partitions * share))
        for item, share in shares
        if share * n_bytes > threshold
    }


def _salt_count(value: Column, hot_keys: Mapping[object, int]) -> Column:
    # Salt counts are powers of two, so only a few set lookups are needed however many hot keys there are.
    keys_by_salt_count = defaultdict(list)
    for item, n_salts in hot_keys.items():
        keys_by_salt_count[n_salts].append(item)
    cases = [
        when(ifnull(value.isin(items), value.isNull() & (None in items)), n)
        for n, items in keys_by_salt_count.items()
    ]
    return coalesce(*cases, lit(1))


def _add_salt(
    rows: DataFrame,
    value: Column,
    split_keys: Mapping[object, int],
    replicated_keys: Mapping[object, int],
) -> DataFrame:
    # Salting by input partition ID also separates identical rows, and gives a retried task the same salt.
    salt = (
        pmod(spark_partition_id(), _salt_count(value, split_keys))
        if split_keys
        else lit(0)
    )
    if not replicated_keys:
        return rows.withColumn(_SALT_COLUMN, salt)
    replicated_df = rows.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), _salt_count(value, replicated_keys) - 1))
    )
    return replicated_df.withColumn(_SALT_COLUMN, col(_SALT_COLUMN) + salt)


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with few rows per key (left, inner, semi or anti).

    ``like`` is a cheaper DataFrame with roughly the same key distribution, such as the source
    table of ``rows``. If given, it is used for hot key detection instead.
    """
    on = list(on)
    like = rows if like is None else like
    key_hash = xxhash64(*on)
    hot_keys = (
        {}
        if fits_in_one_task(like) or _will_be_broadcast(lookup_df)
        else hot_values(like, key_hash)
    )
    if not hot_keys:
        return rows.join(lookup_df, on, how)
    return (
        _add_salt(rows, key_hash, hot_keys, {})
        .join(_add_salt(lookup_df, key_hash, {}, hot_keys), [*on, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def left_join_all(
    base_df: DataFrame, right_dfs: Sequence[DataFrame], key: str
) -> DataFrame:
    """Left-join each of ``right_dfs`` to ``base_df`` on one join key, which may be skewed in any table.

    A hot key's rows are split across salts in the table where it is most skewed and replicated in the rest.
    Each table is shuffled once. A key with duplicates in several tables may fan out and be hot only in the
    result. Such keys are joined separately, with a salt count based on their output row count.
    """
    spark = base_df.sparkSession
    tables = [
        base_df,
        *[right_df.filter(col(key).isNotNull()) for right_df in right_dfs],
    ]
    frequent = run_concurrently(
        spark, [partial(_collect_frequent_values, table, col(key)) for table in tables]
    )
    n_partitions = 4 * max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    fanout_plan = _plan_fanout_key_salting(frequent, n_partitions)
    salting_plan = _build_salting_plan(
        dict(enumerate(map(_select_hot_keys, tables, frequent)))
    )
    salting_plan = {
        item: entry for item, entry in salting_plan.items() if item not in fanout_plan
    }

    def join_tables(dfs: Sequence[DataFrame]) -> DataFrame:
        if salting_plan:
            return _left_join_salted(dfs, key, salting_plan)
        return reduce(lambda acc, df: acc.join(df, key, "left"), dfs)

    if not fanout_plan:
        return join_tables(tables)
    is_fanout_key = null_safe_isin(col(key), fanout_plan)
    fanout_dfs = [
        table.filter(is_fanout_key).repartition(n_partitions) for table in tables
    ]
    fanout_joined_df = _left_join_salted(fanout_dfs, key, fanout_plan, n_partitions)
    return join_tables([table.filter(~is_fanout_key) for table in tables]).unionByName(
        fanout_joined_df
    )


def left_join_bucketed(
    base_df: DataFrame, right_dfs: Sequence[DataFrame], key: str
) -> DataFrame:
    """Left-join tables bucketed identically on the join key, like ``left_join_all``. Only hot keys are shuffled."""
    tables = [
        base_df,
        *[right_df.filter(col(key).isNotNull()) for right_df in right_dfs],
    ]
    salting_plan = _plan_hot_key_salting(tables, key)
    is_hot = null_safe_isin(col(key), salting_plan)
    non_hot_dfs = [table.filter(~is_hot) for table in tables]
    joined_df = reduce(
        lambda acc, df: acc.join(df.hint("merge"), key, "left"), non_hot_dfs
    )
    if not salting_plan:
        return joined_df
    # All rows of a key are in one bucket, so repartition them before salting by partition ID.
    hot_dfs = [
        table.filter(is_hot).repartition(get_shuffle_partitions(base_df.sparkSession))
        for table in tables
    ]
    return joined_df.unionByName(_left_join_salted(hot_dfs, key, salting_plan))


def null_safe_isin(value: Column, items: Collection) -> Column:
    """Return an ``isin`` predicate that accepts None as an item, is never null and supports predicate pushdown."""
    matches_non_null = value.isNotNull() & value.isin(
        [item for item in items if item is not None]
    )
    return matches_non_null | value.isNull() if None in items else matches_non_null


def _plan_hot_key_salting(
    tables: Sequence[DataFrame], key: str
) -> dict[object, tuple[int, int]]:
    """Map each hot key to its salt count and the index of the table where it is most skewed."""
    large_tables = {
        index: table
        for index, table in enumerate(tables)
        if not fits_in_one_task(table)
    }
    hot_keys = run_concurrently(
        tables[0].sparkSession,
        [partial(hot_values, table, col(key)) for table in large_tables.values()],
    )
    return _build_salting_plan(dict(zip(large_tables, hot_keys)))


def _build_salting_plan(
    hot_keys_by_table: Mapping[int, Mapping[object, int]],
) -> dict[object, tuple[int, int]]:
    salting_plan: dict[object, tuple[int, int]] = {}
    for index, hot_keys in hot_keys_by_table.items():
        for item, n_salts in hot_keys.items():
            salting_plan[item] = max(salting_plan.get(item, (0, 0)), (n_salts, index))
    return salting_plan


def _plan_fanout_key_salting(
    frequent: Sequence[Sequence[Row]], n_partitions: int
) -> dict[object, tuple[int, int]]:
    """Build a plan like ``_plan_hot_key_salting`` for keys whose duplicates across tables cause excessive fan-out."""
    counts_by_table = [{row.item: row["count"] for row in rows} for rows in frequent]
    salting_plan = {}
    for item in dict.fromkeys(item for counts in counts_by_table for item in counts):
        row_counts = [counts.get(item, 1) for counts in counts_by_table]
        if (n_joined := math.prod(row_counts)) > max(_MAX_ROWS_PER_KEY, *row_counts):
            n_salts = min(n_joined / _ROWS_PER_SALT, max(row_counts), n_partitions)
            salting_plan[item] = 2 ** math.ceil(math.log2(n_salts)), row_counts.index(
                max(row_counts)
            )
    return salting_plan


def _left_join_salted(
    tables: Sequence[DataFrame],
    key: str,
    salting_plan: Mapping[object, tuple[int, int]],
    n_partitions: int | None = None,
) -> DataFrame:
    """Left-join the tables on the join key and a salt.

    Setting ``n_partitions`` stops adaptive execution from coalescing partitions that are small only before the join.
    """

    def salt_table(index: int) -> tuple[DataFrame, dict[object, int]]:
        split_keys = {
            item: n
            for item, (n, skewed_index) in salting_plan.items()
            if skewed_index == index
        }
        replicated_keys = {
            item: n
            for item, (n, skewed_index) in salting_plan.items()
            if skewed_index != index
        }
        salted_df = _add_salt(tables[index], col(key), split_keys, replicated_keys)
        return (
            salted_df.repartition(n_partitions, key, _SALT_COLUMN)
            if n_partitions
            else salted_df
        ), split_keys

    joined_df, _ = salt_table(0)
    for index in range(1, len(tables)):
        right_df, split_keys = salt_table(index)
        # Drop replicas with no match for their salt: the original row already matched under another salt.
        joined_df = (
            joined_df.join(
                right_df.withColumn("_matched", lit(True)), [key, _SALT_COLUMN], "left"
            )
            .filter(
                col("_matched").isNotNull() | (_salt_count(col(key), split_keys) == 1)
            )
            .drop("_matched")
        )
    return joined_df.drop(_SALT_COLUMN)
