"""Multiclass classification, and evaluation based on a sparse confusion matrix."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    element_at,
    isnan,
    lit,
    posexplode,
    try_divide,
    when,
)

from purser.functions.scores import class_scores, softmax
from purser.operators.boosting import TreeSettings
from purser.operators.features import count_cells
from purser.operators.model import TreeModel, margins
from purser.operators.resumable_boosting import Boosting
from purser.schemas import Roles
from purser.sources.folders import Folder
from purser.sources.scratch import materialize

_CLASS_COUNTS = ("n_true", "n_predicted", "n_correct")


@dataclass(frozen=True)
class MulticlassModel:
    """One tree ensemble per class. Class probabilities are the softmax of the ensembles' margins."""

    flavor: ClassVar[str] = "multiclass"
    classes: Sequence
    per_class: Sequence[TreeModel]

    def classify(
        self, features_df: DataFrame, output: str = "predicted_class"
    ) -> DataFrame:
        """Add ``probabilities``, in class order, and the most probable class. Ties go to the first class."""
        probabilities = array(
            *softmax([col("probabilities")[i] for i in range(len(self.classes))])
        )
        argmax_position = array_position(
            "probabilities", array_max("probabilities")
        ).cast("int")
        scored_df = features_df.withColumn(
            "probabilities", margins(self.per_class)
        ).withColumn("probabilities", probabilities)
        return scored_df.withColumn(
            output, element_at(lit(list(self.classes)), argmax_position)
        )

    def score(self, features_df: DataFrame, roles: Roles, output: str) -> DataFrame:
        return self.classify(features_df, output).drop("probabilities")

    def rank(self, features_df: DataFrame, roles: Roles, output: str) -> DataFrame:
        """Add the probability of class 1, or null if the model has no such class."""
        probability = (
            col("probabilities")[self.classes.index(1)]
            if 1 in self.classes
            else lit(None).cast("double")
        )
        return (
            self.classify(features_df, output)
            .withColumn(output, probability)
            .drop("probabilities")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        payload = {
            "classes": list(self.classes),
            "per_class": [model.to_plain() for model in self.per_class],
        }
        Folder(spark, path).publish_text("model.json", json.dumps(payload))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MulticlassModel":
        payload = json.loads(Folder(spark, path).read_text("model.json"))
        return cls(
            payload["classes"],
            [TreeModel.from_plain(model_dict) for model_dict in payload["per_class"]],
        )


def validate_classes(roles: Roles, classes: Sequence) -> None:
    """Raise ``ValueError`` if there are duplicate or fewer than two classes, or if the label is also an input."""
    if len(set(classes)) != len(classes) or len(classes) < 2:
        raise ValueError(f"Give two or more different classes; got {list(classes)}")
    if roles.label in roles.inputs:
        raise ValueError(f"The label {roles.label} cannot also be an input")


def fit_multiclass(
    features_df: DataFrame,
    roles: Roles,
    classes: Sequence,
    settings: TreeSettings = TreeSettings(),
    start: MulticlassModel | None = None,
    counted: bool = False,
) -> MulticlassModel:
    """Fit preprocessing and one tree per class per boosting round on the rows whose label is in ``classes``.

    If ``start`` is given, training continues from that model, which must have the same classes in the same order.
    Set ``counted`` if the input is already the materialized output of ``count_cells``.
    """
    if start and list(start.classes) != list(classes):
        raise ValueError(
            f"A model of the classes {list(start.classes)} cannot be continued for {list(classes)}"
        )
    validate_classes(roles, classes)
    labelled_df = features_df.filter(col(roles.label).isin(list(classes)))
    indexed_df = labelled_df.withColumn(
        roles.label, array_position(lit(list(classes)), col(roles.label)) - 1
    )
    cells_df = indexed_df if counted else materialize(count_cells(indexed_df, roles))
    boosting = Boosting(cells_df, roles, len(classes), start.per_class if start else ())
    return MulticlassModel(list(classes), boosting.run(settings))


def confusion_matrix(
    scored: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``n_rows`` for each observed (``actual``, ``predicted``) pair per group, excluding null classes."""
    class_cols = [col(label).alias("actual"), col(prediction).alias("predicted")]
    n_rows = F.sum(col(weight) if weight else lit(1)).alias("n_rows")
    # Filter predictions after aggregating: predicate pushdown would otherwise make Spark score every row twice.
    grouped = scored.dropna(subset=label).groupBy(*by, *class_cols)
    has_prediction = col(prediction).isNotNull()
    if dict(scored.dtypes)[prediction] in ("float", "double"):
        has_prediction &= ~isnan(prediction)
    return (
        grouped.agg(n_rows, count_if(has_prediction).alias("_n"))
        .filter("_n > 0")
        .drop("_n")
    )


def class_report(matrix_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts and metrics for every actual or predicted ``class_label`` in a ``confusion_matrix``."""
    exploded_df = matrix_df.select(
        "*", posexplode(array("actual", "predicted")).alias("end", "class_label")
    )
    is_actual = col("end") == 0
    conditions = (
        is_actual,
        ~is_actual,
        is_actual & (col("actual") == col("predicted")),
    )
    count_aggs = [
        F.sum(when(condition, col("n_rows")).otherwise(0)).alias(name)
        for name, condition in zip(_CLASS_COUNTS, conditions)
    ]
    return (
        exploded_df.groupBy(*by, "class_label")
        .agg(*count_aggs)
        .withColumns(class_scores(*map(col, _CLASS_COUNTS)))
    )


def multiclass_metrics(
    scored: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``n_rows`` and support-weighted precision, recall and F1 for each group."""
    report_df = class_report(
        confusion_matrix(scored, label, prediction, by, weight), by
    )
    n_true = col("n_true")
    metric_names = [
        column
        for column in report_df.columns
        if column.endswith("_score") and column not in by
    ]
    metric_cols = [
        try_divide(F.sum(n_true * col(name)), F.sum(n_true)).alias(name)
        for name in metric_names
    ]
    return report_df.groupBy(*by).agg(F.sum(n_true).alias("n_rows"), *metric_cols)
