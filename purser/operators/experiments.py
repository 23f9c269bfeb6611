"""Reading the ledger of runs and their metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    isnan,
    median,
    row_number,
    struct,
    when,
)

from purser.functions.scores import METRIC_COLUMNS
from purser.sources.scratch import materialize


def _metric_sort_key(extra: Sequence[str] = ()) -> Column:
    """Orders a metric's rows: the latest counts, and among those the greatest, NaN above all."""
    return struct("logged_at", "metric_value", *extra)


def validate_metric_name(metric: str) -> None:
    if metric not in METRIC_COLUMNS:
        raise ValueError(
            f"Unknown statistic {metric!r}; choose one of {', '.join(METRIC_COLUMNS)}"
        )


def get_latest_metrics(run_metrics: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The current ``metric_value`` of every run and metric name, with the ``keep`` columns of its row."""
    latest = run_metrics.groupBy("run_id", "metric_name").agg(
        F.max(_metric_sort_key(keep)).alias("latest")
    )
    return latest.select(
        "run_id",
        "metric_name",
        *[f"latest.{column}" for column in ("metric_value", *keep)],
    )


def pivot_run_metrics(run_metrics: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """One row per run that logged any of these statistics, with the current value of each as a column."""
    for metric in metrics:
        validate_metric_name(metric)
    values = [
        F.max(when(col("metric_name") == name, _metric_sort_key()))[
            "metric_value"
        ].alias(name)
        for name in metrics
    ]
    return (
        run_metrics.filter(col("metric_name").isin(*metrics))
        .groupBy("run_id")
        .agg(*values)
    )


def filter_finished_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(col("run_status") == "FINISHED")


def _scored_runs(
    runs: DataFrame, run_metrics: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    scores = pivot_run_metrics(run_metrics, ["f1_testing", *also])
    return filter_finished_runs(runs).join(
        scores.filter(col("f1_testing").isNotNull() & ~isnan("f1_testing")), "run_id"
    )


def build_leaderboard(
    runs: DataFrame, run_metrics: DataFrame, n_places: int = 3
) -> DataFrame:
    """Each experiment's best finished runs by test F1; ties go to the earlier start, then the lower id."""
    columns = ["run_id", "model_name", "f1_testing", "f1_training"]
    ranked = materialize(
        _scored_runs(runs, run_metrics, ["f1_training"]).select(
            "experiment", "started_at", *columns
        )
    )
    order = Window.partitionBy("experiment").orderBy(
        desc("f1_testing"), "started_at", "run_id"
    )
    # A filter on the row number is applied before the shuffle too: each task sends only its own leaders.
    leaders = ranked.withColumn("place", row_number().over(order)).filter(
        col("place") <= n_places
    )
    sizes = ranked.groupBy("experiment").agg(count("*").alias("n_ranked"))
    return leaders.join(sizes, "experiment").select(
        "experiment", "place", *columns, "n_ranked"
    )


def compare_parameters(runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """The test F1 of finished runs per tree count and depth.

    The exact median keeps one count per distinct score, and scores have two decimals.
    """
    settings = ["n_estimators", "max_depth"]
    return (
        _scored_runs(runs, run_metrics)
        .select("params.*", "experiment", "f1_testing")
        .dropna(subset=settings)
        .groupBy(*settings)
        .agg(
            count("*").alias("n_runs"),
            count_distinct("experiment").alias("n_experiments"),
            avg("f1_testing").alias("mean_f1"),
            median("f1_testing").alias("median_f1"),
            F.max("f1_testing").alias("best_f1"),
        )
    )
