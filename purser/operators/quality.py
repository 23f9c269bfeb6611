"""Data quality checks and profiles for the sources and the feature table, to review before training."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    percentile_approx,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructField

from purser.functions.values import to_category, nan_to_null
from purser.operators.preprocessing import unpivot_categories, count_categories
from purser.operators.skew import frequent_items, skew_aware_join
from purser.sources.datasets import create_small_df
from purser.sources.scratch import materialize


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def audit_keys(sources: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count each source's null, duplicate and conflicting keys, and its key mismatches with the first source.

    Only the key column is aggregated over all rows. Full rows are compared only for duplicate keys.
    """
    source_indices = range(len(sources))
    has_key = col("has_key")
    count_cols = [f"rows_{index}" for index in source_indices]
    keys_df = _union_by_name(
        [
            df.select(key, lit(index).alias("source"))
            for index, df in enumerate(sources.values())
        ]
    )
    key_counts_df = keys_df.groupBy(key).agg(
        *[
            count_if(col("source") == index).alias(count_cols[index])
            for index in source_indices
        ]
    )
    # Keys with no duplicates in any source are reduced to a count per combination of sources containing them.
    duplicate_key = when(array_max(array(*count_cols)) > 1, col(key)).alias(key)
    patterns_df = key_counts_df.select(
        duplicate_key, col(key).isNotNull().alias("has_key"), *count_cols
    )
    patterns_df = materialize(
        patterns_df.groupBy(*patterns_df.columns).agg(count("*").alias("n_keys"))
    )

    def find_conflicts(index: int, df: DataFrame) -> DataFrame:
        duplicate_keys_df = patterns_df.filter(
            has_key & (col(count_cols[index]) > 1)
        ).select(key)
        distinct_df = skew_aware_join(df, duplicate_keys_df, [key], "semi").distinct()
        return (
            distinct_df.groupBy(key)
            .count()
            .filter("count > 1")
            .select(lit(index).alias("conflicts_in"))
        )

    def sum_over_keys(value: Column) -> Column:
        return coalesce(F.sum(value * col("n_keys")), lit(0))

    def count_keys_where(condition: Column) -> Column:
        return sum_over_keys((has_key & condition).cast("int"))

    def summarize_source(index: int, name: str) -> Column:
        row_count = col(count_cols[index])
        in_base = col(count_cols[0]) > 0
        return struct(
            lit(name).alias("source_name"),
            sum_over_keys(row_count).alias("n_rows"),
            sum_over_keys(when(~has_key, row_count)).alias("n_null_ids"),
            count_keys_where(row_count > 0).alias("n_ids"),
            count_keys_where(row_count > 1).alias("n_repeated_ids"),
            count_if(col("conflicts_in") == index).alias("n_conflicting_ids"),
            count_keys_where((row_count > 0) & ~in_base).alias("n_ids_without_ticket"),
            count_keys_where((row_count == 0) & in_base).alias("n_ticket_ids_absent"),
        )

    combined_df = _union_by_name(
        [patterns_df, *map(find_conflicts, source_indices, sources.values())]
    )
    return combined_df.agg(
        array(*map(summarize_source, source_indices, sources)).alias("findings")
    ).select(inline("findings"))


def join_fanout(
    tickets: DataFrame, demographics: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Find the passengers that would fan out to multiple rows in the feature join, without running the join."""
    combined_df = _union_by_name(
        [
            tickets.select("passenger_id", lit("tickets").alias("source")),
            demographics.select("passenger_id", lit("demographics").alias("source")),
            outcomes.select(
                "passenger_id", lit("outcomes").alias("source"), "survived"
            ),
        ]
    )
    source_counts = [
        expr(f"count_if(source = '{name}') AS n_{name}")
        for name in ("tickets", "demographics", "outcomes")
    ]
    return (
        combined_df.filter(col("passenger_id").isNotNull())
        .groupBy("passenger_id")
        .agg(
            *source_counts,
            expr(
                "count_if(survived = 0) > 0 AND count_if(survived = 1) > 0 AS label_conflict"
            ),
        )
        .withColumn(
            "n_feature_rows",
            expr("n_tickets * greatest(n_demographics, 1) * greatest(n_outcomes, 1)"),
        )
        .filter("n_feature_rows > 1")
        .select(
            "passenger_id",
            "n_tickets",
            "n_demographics",
            "n_outcomes",
            "n_feature_rows",
            "label_conflict",
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: null, NaN and empty counts, exact distinct count, and min, max and mean of finite values."""

    def to_value_struct(field: StructField) -> Column:
        parts = (
            (lit(None), field.name)
            if isinstance(field.dataType, NumericType)
            else (field.name, lit(None))
        )
        return (
            struct(*parts)
            .cast("struct<text: string, number: double>")
            .alias(field.name)
        )

    value_counts_df = (
        df.select(*map(to_value_struct, df.schema))
        .unpivot([], df.columns, "column_name", "entry")
        .groupBy("column_name", "entry.text", "entry.number")
        .agg(count("*").alias("n"))
    )
    # Zero-count rows keep every column in the report, even for an empty table.
    placeholders_df = create_small_df(
        df.sparkSession,
        [{"column_name": name, "n": 0} for name in df.columns],
        "column_name string, n bigint",
    )
    return (
        _union_by_name([value_counts_df, placeholders_df])
        .withColumn(
            "finite", expr("if(abs(number) < double('Infinity'), number, NULL)")
        )
        .groupBy("column_name")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(if(text IS NULL AND number IS NULL, n, 0)) AS n_null"),
            expr("sum(if(isnan(number), n, 0)) AS n_nan"),
            expr("sum(if(text = '', n, 0)) AS n_empty"),
            expr(
                "count_if(text IS NOT NULL OR nanvl(number, NULL) IS NOT NULL) AS n_distinct"
            ),
            expr("min(finite) AS min_value"),
            expr("max(finite) AS max_value"),
            expr("sum(finite * n) / sum(if(finite IS NULL, NULL, n)) AS mean_value"),
        )
    )


def measure_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    bucket_width: int = 10,
    max_value: int = 100,
) -> DataFrame:
    """Compute the population stability index (PSI) of each feature between two tables.

    Numeric values are clamped to [0, ``max_value``] and bucketed by ``bucket_width``; missing values share a bucket.
    Every bucket count is smoothed by adding 0.5, so the index stays finite when a bucket is empty in one table.
    """

    def bucketize(column: str) -> Column:
        value = nan_to_null(col(column))
        return when(
            value.isNotNull(),
            floor(least(greatest(value, lit(0)), lit(max_value)) / bucket_width),
        )

    features = [*categorical, *numeric]
    bucketed_dfs = [
        df.select(
            *categorical,
            *[bucketize(column).alias(column) for column in numeric],
            lit(is_new).alias("is_new"),
        )
        for is_new, df in ((False, baseline_df), (True, current_df))
    ]
    bucket_counts_df = (
        unpivot_categories(_union_by_name(bucketed_dfs), features, keep=["is_new"])
        .groupBy("feature", "category")
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
    )
    placeholders_df = create_small_df(
        baseline_df.sparkSession,
        [{"feature": name} for name in features],
        "feature string",
    )
    # The table totals cancel out of the logarithm, so the PSI needs no second pass.
    log_ratio = log((col("new") + 0.5) / (col("old") + 0.5))
    current_mean, baseline_mean = (
        F.sum((col(side) + 0.5) * log_ratio) / F.sum(col(side) + 0.5)
        for side in ("new", "old")
    )
    return (
        _union_by_name([bucket_counts_df, placeholders_df])
        .groupBy("feature")
        .agg(
            count("category").alias("n_buckets"),
            coalesce(F.sum("old"), lit(0)).alias("n_old"),
            coalesce(F.sum("new"), lit(0)).alias("n_new"),
            greatest(current_mean - baseline_mean, lit(0.0)).alias("psi"),
        )
    )


def unseen_categories(
    baseline_df: DataFrame, current_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the categories in ``current_df`` but not ``baseline_df``, with their count and share of current rows."""
    current_counts_df = materialize(count_categories(current_df, columns))
    n_current_rows = (
        current_counts_df.filter(col("feature") == columns[0])
        .agg(F.sum("n_rows"))
        .first()[0]
    )
    unseen_df = current_counts_df.join(
        count_categories(baseline_df, columns), ["feature", "category"], "anti"
    )
    return unseen_df.withColumn("row_share", col("n_rows") / lit(n_current_rows or 1))


def label_rates(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Compute the positive label rate for each category of each column."""
    return (
        unpivot_categories(df, columns, keep=[label_col])
        .groupBy("feature", "category")
        .agg(
            count("*").alias("n_rows"),
            count_if(col(label_col) == 1).alias("n_survived"),
        )
        .withColumn("survival_rate", col("n_survived") / col("n_rows"))
    )


def approx_quantiles(
    df: DataFrame,
    group_col: str,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate per-group quantiles of each column's non-missing values in one pass, using mergeable sketches."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        df.select(
            to_category(col(group_col)).alias(group_col),
            *[nan_to_null(col(name)).alias(name) for name in columns],
        )
        .unpivot(group_col, list(columns), "feature", "value")
        .dropna(subset="value")
        .groupBy(group_col, "feature")
        .agg(
            count("*").alias("n_values"),
            percentile_approx("value", fractions, round(1 / rank_error)).alias("at"),
        )
        .select(
            group_col,
            "feature",
            "n_values",
            posexplode("at").alias("position", "quantile_value"),
        )
        .select(
            group_col,
            "feature",
            lit(list(percentiles))[col("position")].alias("quantile_pct"),
            "n_values",
            "quantile_value",
        )
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return each column's values that occur in at least ``min_share`` of the rows, and none below half that share.

    Uses a fixed-size frequent-items sketch per column instead of counting every distinct value.
    Its error is under a quarter of ``min_share``, which is the margin on either side of the threshold.
    """
    return (
        frequent_items(
            df.select(*columns),
            n_items=round(2 / min_share) + 1,
            n_tracked=round(20 / min_share),
        )
        .filter(
            col("item").isNotNull() & (col("count") >= 0.75 * min_share * col("n_rows"))
        )
        .select(
            "column_name",
            col("item").alias("column_value"),
            col("count").alias("approx_rows"),
        )
    )
