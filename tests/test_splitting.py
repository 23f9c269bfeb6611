import math
from collections import Counter

import pytest
from pyspark.sql.functions import desc, least, lit, spark_partition_id

from purser.operators import splitting
from purser.operators.splitting import assign_folds, holdout_split
from purser.queries import preprocessing
from purser.queries.features_sql import FEATURE_ROWS
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    to_sorted_rows,
    run_sql,
)


def sizes(df, column):
    return dict(df.groupBy(column).count().collect())


@pytest.mark.parametrize(
    ("n_rows", "fraction", "n_testing"),
    [(0, 0.25, 0), (1, 0.25, 1), (891, 0.25, 223), (100, 0.07, 7)],
)
def test_holdout_set_has_exact_size(spark, n_rows, fraction, n_testing):
    split_sizes = Counter(
        sizes(holdout_split(spark.range(n_rows), fraction), "split_name")
    )
    assert (split_sizes["testing"], split_sizes["training"]) == (
        n_testing,
        n_rows - n_testing,
    )


def test_split_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    duplicates = [(None, "x"), ("x", None), (None, None)] * 9
    df = create_df(
        spark, "a string, b string", duplicates + [(str(i), "y") for i in range(40)]
    )
    split_rows = to_sorted_rows(holdout_split(df))
    assert split_rows == to_sorted_rows(
        holdout_split(df.orderBy(desc("a")).repartition(3))
    )
    assert split_rows != to_sorted_rows(holdout_split(df, seed=7))
    assert sum(split_name == "testing" for *_, split_name in split_rows) == 17


def test_only_duplicate_keys_are_regrouped_with_passthrough_columns(spark, monkeypatch):
    df = spark.range(1_000).selectExpr(
        "if(id < 990, id, nullif(id % 2, 1) - 1) AS key", "string(id % 4) AS carried"
    )
    original_fn = splitting.over_earlier_stored_rows
    group_counts = []

    def record_group_count(groups_df, *args, **kwargs):
        group_counts.append(groups_df.count())
        return original_fn(groups_df, *args, **kwargs)

    monkeypatch.setattr(splitting, "over_earlier_stored_rows", record_group_count)
    split_df = holdout_split(df, drawn_on=["key"])
    assert_same_rows(split_df.drop("split_name"), df)
    assert_same_rows(split_df.drop("carried"), holdout_split(df.select("key")))
    assert group_counts == [4]


def test_large_duplicate_group_is_sampled_per_row_across_partitions(spark, as_if_large):
    split_df = holdout_split(
        spark.range(450_000).select(least("id", lit(1_000)).alias("value"))
    )
    assert sizes(split_df, "split_name") == {"testing": 112_500, "training": 337_500}
    duplicates_df = split_df.filter("value = 1000")
    assert abs(sizes(duplicates_df, "split_name")["testing"] / 449_000 - 0.25) < 0.001
    assert (
        len(sizes(duplicates_df.withColumn("task", spark_partition_id()), "task")) > 1
    )


@pytest.mark.parametrize(
    ("n_rows", "expected"), [(2, [1, 1]), (10_003, [2500, 2501, 2501, 2501])]
)
def test_fold_sizes_differ_by_at_most_one_row(spark, n_rows, expected):
    assert (
        sorted(sizes(assign_folds(spark.range(n_rows)), "fold_no").values()) == expected
    )


def test_fold_boundaries_are_computed_in_shared_scans(spark, monkeypatch):
    monkeypatch.setattr(splitting, "_HISTOGRAM_BITS", 3)
    df = spark.range(1_003)
    sc = spark.sparkContext
    job_counts = {}
    for n_folds in (2, 10):
        sc.setLocalProperty("spark.jobGroup.id", f"{n_folds} folds")
        folds_df = assign_folds(df, n_folds)
        sc.setLocalProperty("spark.jobGroup.id", None)
        job_counts[n_folds] = len(
            sc.statusTracker().getJobIdsForGroup(f"{n_folds} folds")
        )
    assert sorted(sizes(folds_df, "fold_no").values()) == [100] * 7 + [101] * 3
    assert 0 < job_counts[10] < 2 * job_counts[2]


def test_passenger_split_keeps_all_labelled_rows_and_is_unbiased(spark, dirty_tables):
    split_table = preprocessing.holdout_split(spark, dirty_tables).toArrow()
    labelled_sql = f"SELECT passenger_id, pclass, survived FROM ({FEATURE_ROWS}) WHERE survived IN (0, 1)"
    assert_same_rows(
        split_table.drop_columns("split_name"), run_sql(labelled_sql, dirty_tables)
    )

    pdf = split_table.to_pandas().sort_values("passenger_id", ignore_index=True)
    is_testing = pdf.split_name == "testing"
    assert is_testing.sum() == math.ceil(len(pdf) / 4)
    for group_keys in (pdf.pclass, pdf.survived, pdf.index * 10 // len(pdf)):
        for _, group in is_testing.groupby(group_keys):
            assert len(group) < 400 or abs(group.mean() - 0.25) <= 2.2 / math.sqrt(
                len(group)
            )


def test_reading_split_reuses_materialized_sort_keys_for_unique_rows(spark):
    df = spark.range(300).selectExpr("id AS key", "id % 7 AS carried")
    split_df = holdout_split(df, drawn_on=["key"]).select("split_name")
    assert "ReadSchema: struct<_ticket:bigint,_n_alike:bigint>" in get_physical_plan(
        split_df
    )


def test_cutoff_search_reads_only_materialized_sort_keys(spark):
    df = spark.range(300).selectExpr("id % 200 AS key", "id % 2 AS other")
    plan = get_physical_plan(holdout_split(df).select("split_name"))
    assert "ReadSchema: struct<_ticket:bigint>" in plan and "xxhash64" not in plan


def test_sort_keys_are_unchanged_when_duplicates_span_multiple_tasks(
    spark, monkeypatch
):
    df = create_df(
        spark,
        "a string",
        [(str(size),) for size in (1, 3, 4, 5, 8, 9, 14) for _ in range(size)],
    )
    expected_df, expected_count = splitting.add_random_sort_keys(df, 1)
    monkeypatch.setattr(splitting, "_COPIES_PER_TASK", 4)
    actual_df, actual_count = splitting.add_random_sort_keys(df, 1)
    assert actual_count == expected_count == expected_df.distinct().count() == 44
    assert_same_rows(actual_df, expected_df)
