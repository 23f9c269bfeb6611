"""Classification metrics. Every report is derived from a single aggregation to four confusion counts per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, count_if, inline, lit, struct

from purser.functions.scores import (
    CONFUSION_CELLS,
    METRIC_NAMES,
    SPLITS,
    class_counts,
    class_scores,
    confusion_counts,
    confusion_total,
    weighted_scores,
)
from purser.functions.values import is_class, round_metric
from purser.functions.vectorized import bootstrap_f1_stddev


def compute_confusion_counts(
    scored: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute confusion counts per group, using only rows whose label and prediction are both 0 or 1."""
    actual = col(label)
    predicted = col(prediction)
    count_exprs = confusion_counts(actual, predicted, col(weight) if weight else 1)
    # Avoid filtering on the prediction: Spark would push the predicate below the model and score every row twice.
    counts = (
        scored.filter(is_class(actual))
        .groupBy(*by)
        .agg(*count_exprs, count_if(is_class(predicted)).alias("_n"))
    )
    return (counts.filter("_n > 0") if by else counts).drop("_n")


def add_weighted_scores(counts: DataFrame) -> DataFrame:
    """Add ``n_rows`` and the support-weighted scores to rows of confusion counts."""
    return counts.withColumns({"n_rows": confusion_total(), **weighted_scores()})


def weighted_metrics(
    scored: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute support-weighted precision, recall and F1 per group."""
    return add_weighted_scores(
        compute_confusion_counts(scored, label, prediction, by, weight)
    ).drop(*CONFUSION_CELLS)


def per_class_report(
    scored: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts and scores per group for both classes, even if one never occurs."""
    count_names = ("n_true", "n_predicted", "n_correct")
    class_structs = [
        struct(
            lit(class_label).alias("class_label"),
            *[
                count.alias(name)
                for name, count in zip(count_names, class_counts(class_label))
            ],
        )
        for class_label in (0, 1)
    ]
    counts = compute_confusion_counts(scored, label, prediction, by).select(
        *by, inline(array(*class_structs))
    )
    return counts.withColumns(class_scores(*map(col, count_names)))


def to_named_metrics(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot ``weighted_metrics`` per ``split_name`` into rounded, named metrics such as 'f1_testing'."""
    measures = metrics.select(
        *by,
        "split_name",
        *[col(f"{measure}_score").alias(measure) for measure in METRIC_NAMES],
    )
    return measures.unpivot(
        [*by, "split_name"], list(METRIC_NAMES), "measure", "score"
    ).select(
        *by,
        concat_ws("_", "measure", "split_name").alias("metric_name"),
        round_metric(col("score")).alias("metric_value"),
    )


def validation_report(
    scored: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the six metrics that are logged per run and compared for promotion. Empty splits are omitted."""
    splits_df = scored.filter(col("split_name").isin(*SPLITS))
    return to_named_metrics(
        weighted_metrics(splits_df, label, prediction, [*by, "split_name"]), by
    )


def bootstrap_f1_error(
    scored: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str],
    n_resamples: int = 2_000,
) -> DataFrame:
    """Compute each group's weighted F1 and its bootstrap standard error. The estimate is deterministic."""
    standard_error = bootstrap_f1_stddev(array(*CONFUSION_CELLS), n_resamples)
    counts = add_weighted_scores(
        compute_confusion_counts(scored, label, prediction, by)
    )
    return counts.select(
        *by, "n_rows", "f1_score", standard_error.alias("standard_error")
    )


def require_non_empty(df: DataFrame, table_name: str) -> int:
    """Return the row count, raising ``ValueError`` if it is zero."""
    n_rows = df.count()
    if not n_rows:
        raise ValueError(f"Table {table_name} holds no rows")
    return n_rows
