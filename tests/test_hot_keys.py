"""Tests that skew-aware joins and running aggregates match the plain versions and keep partitions balanced."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, spark_partition_id, when

from purser.operators.ordered import (
    max_aggregate,
    over_earlier_rows,
    over_earlier_stored_rows,
    sum_aggregate,
)
from purser.operators.skew import hot_values, left_join_all, skew_aware_join
from purser.session import session_settings
from tests.support import assert_same_rows, create_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def create_skewed_df(spark, column, hot_key, n_hot=0):
    """Create a multi-partition DataFrame with 60 distinct keys, a null key and ``n_hot`` identical hot-key rows."""
    key = when(col("id") > 60, lit(hot_key)).when(
        col("id") < 60, col("id").cast("string")
    )
    df = spark.range(0, 61 + n_hot, numPartitions=8)
    return df.select(
        key.cast("string").alias("key"), least("id", lit(61)).alias(column)
    )


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_skew_aware_join_matches_plain_join(spark, how):
    df = (
        create_skewed_df(spark, "a", "7", 200)
        .union(create_skewed_df(spark, "a", "absent", 200))
        .union(create_skewed_df(spark, "a", None, 200))
    )
    lookup_df = create_skewed_df(spark, "b", "7", 1).filter("b % 3 = 1")
    assert_same_rows(
        skew_aware_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_hot_keys_are_detected_by_byte_size_despite_small_row_fraction(spark):
    # 300 keys, each with 0.1% of the rows, at 8 bytes per row.
    df = spark.range(0, 100_000, numPartitions=2).selectExpr(
        "if(id < 30000, id % 300, id)"
    )
    cluster_conf = {
        "spark.sql.shuffle.partitions": "10000",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with session_settings(spark, cluster_conf):
        assert hot_values(df, df[0]).keys() == set(range(300))
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
            assert not hot_values(df, df[0])


def test_skew_aware_join_handles_empty_input(spark):
    assert skew_aware_join(
        create_skewed_df(spark, "a", "7").filter("a > 99"),
        create_skewed_df(spark, "b", "7"),
        ["key"],
    ).isEmpty()


def test_skew_aware_join_spreads_hot_key_across_partitions(spark):
    df = create_skewed_df(spark, "a", "7", 2000)
    lookup_df = create_skewed_df(spark, "b", None)
    assert largest_partition_fraction(df.join(lookup_df, "key", "left")) > 0.9
    assert largest_partition_fraction(skew_aware_join(df, lookup_df, ["key"])) < 0.5


@pytest.mark.parametrize(
    "hot",
    [
        [("7", 2000), (None, 0), (None, 0)],
        [(None, 2000), (None, 500), (None, 0)],
        [(None, 0), ("7", 2000), ("absent", 300)],
        [("7", 20), ("8", 400), ("7", 90)],
    ],
    ids=["base", "null", "other", "several"],
)
def test_left_join_all_handles_skew_in_any_input(spark, hot):
    base, first, second = (
        create_skewed_df(spark, column, *skew_args)
        for column, skew_args in zip("abc", hot)
    )
    first = first.filter("b != 3")
    joined = left_join_all(base, [first, second], "key")
    assert_same_rows(
        joined, base.join(first, "key", "left").join(second, "key", "left")
    )
    assert largest_partition_fraction(joined) < 0.5


@pytest.mark.parametrize(
    "n_copies", [(200, 150, 100), (100, 150, 200)], ids=["base", "other"]
)
def test_left_join_all_handles_skew_caused_only_by_join_fan_out(spark, n_copies):
    def create_input_df(column, n):
        key = when(col("id") < n, "many").when(
            col("id") > n, (col("id") - n).cast("string")
        )
        return spark.range(0, n + 20, numPartitions=1).select(
            key.alias("key"), col("id").alias(column)
        )

    def checksum_by_key(df):
        return df.groupBy("key").agg(
            count("*"), F.sum(F.hash("a", "b", "c").cast("bigint"))
        )

    base, first, second = map(create_input_df, "abc", n_copies)
    first = first.filter("key != '3'")
    default_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "10m",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with session_settings(spark, default_conf):
        joined = left_join_all(base, [first, second], "key")
        assert_same_rows(
            checksum_by_key(joined),
            checksum_by_key(
                base.join(first, "key", "left").join(second, "key", "left")
            ),
        )
        assert largest_partition_fraction(joined) < 0.4


@pytest.mark.parametrize("running", [over_earlier_rows, over_earlier_stored_rows])
def test_running_aggregates_carry_across_partitions_of_skewed_group(spark, running):
    rng = random.Random(5)
    groups = ["huge"] * 6 + ["a", "z", None]
    rows = [
        (rng.choice(groups), position, rng.choice([None, rng.randrange(1000)]))
        for position in range(400)
    ]
    df = create_df(spark, "grp string, place int, value int", rows)
    window = (
        Window.partitionBy("grp")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = running(
        df,
        ["grp"],
        ["place"],
        top=max_aggregate(col("value")),
        total=sum_aggregate(col("value")),
    )
    assert_same_rows(
        totals, df.select("*", F.max("value").over(window), F.sum("value").over(window))
    )
    assert largest_partition_fraction(totals) < 0.25
