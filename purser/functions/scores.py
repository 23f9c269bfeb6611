"""Binary classification metrics derived from the four confusion matrix counts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    expr,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)

# Maps each count column to its (label, prediction) pair; 1 is the positive class.
CONFUSION_CELLS = {
    "n_true_positive": (1, 1),
    "n_false_positive": (0, 1),
    "n_false_negative": (1, 0),
    "n_true_negative": (0, 0),
}
METRIC_NAMES = ("precision", "recall", "f1")
SPLITS = ("training", "testing")
METRIC_COLUMNS = tuple(
    f"{metric}_{split}" for metric in METRIC_NAMES for split in SPLITS
)


def confusion_counts(
    label: Column, prediction: Column, weight: Column | int = 1
) -> list[Column]:
    """Return aggregates for the four confusion counts, ignoring rows whose label or prediction is not 0 or 1."""
    return [
        coalesce(
            F.sum(when((label == actual) & (prediction == predicted), weight)), lit(0)
        ).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def confusion_total() -> Column:
    """Return the sum of the four confusion counts."""
    return expr(" + ".join(CONFUSION_CELLS))


def class_counts(class_label: int) -> tuple[Column, Column, Column]:
    """Return a class's actual, predicted and correctly predicted row counts from the confusion counts."""

    def sum_counts(predicate) -> Column:
        return expr(
            " + ".join(
                name for name, pair in CONFUSION_CELLS.items() if predicate(*pair)
            )
        )

    return (
        sum_counts(lambda actual, _: actual == class_label),
        sum_counts(lambda _, predicted: predicted == class_label),
        sum_counts(lambda actual, predicted: actual == predicted == class_label),
    )


def class_scores(
    n_true: Column, n_predicted: Column, n_correct: Column
) -> dict[str, Column]:
    """Return precision, recall and F1 for one class; a zero denominator gives 0."""

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    return {
        "precision_score": safe_divide(n_correct, n_predicted),
        "recall_score": safe_divide(n_correct, n_true),
        "f1_score": safe_divide(2 * n_correct, n_true + n_predicted),
    }


def weighted_scores() -> dict[str, Column]:
    """Return support-weighted precision, recall and F1 from the confusion counts; null if there are no rows."""
    negative_counts = class_counts(0)
    positive_counts = class_counts(1)
    negative_scores = class_scores(*negative_counts)
    positive_scores = class_scores(*positive_counts)
    return {
        name: try_divide(
            negative_counts[0] * negative_scores[name]
            + positive_counts[0] * positive_scores[name],
            confusion_total(),
        )
        for name in negative_scores
    }


def log_loss(label: Column, margin: Column) -> Column:
    """Compute the per-row log loss from a log-odds margin without overflow."""
    wrong_class_margin = when(label == 1, -margin).otherwise(margin)
    return greatest(wrong_class_margin, lit(0.0)) + log1p(
        exp(-F.abs(wrong_class_margin))
    )


def softmax(margins: Sequence[Column]) -> list[Column]:
    """Convert the margins of two or more classes to probabilities without overflow."""
    exp_margins = [exp(margin - greatest(*margins)) for margin in margins]
    total = sum(exp_margins[1:], exp_margins[0])
    return [exp_margin / total for exp_margin in exp_margins]
