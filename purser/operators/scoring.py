"""Score feature rows with a single model, many stored models, or arbitrary Python code."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import batched
from typing import ClassVar, Protocol, Self, runtime_checkable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, lit, posexplode, struct

from purser.functions.python_models import PythonModel, predict_with_python_model
from purser.operators.features import feature_columns
from purser.operators.model import TreeModel, margin_to_class, margins
from purser.schemas import PASSENGER_ROLES, Roles
from purser.sources.datasets import create_small_df
from purser.sources.scratch import materialize

MODELS_PER_PASS = 32


@runtime_checkable
class FolderModel(Protocol):
    """A model that is saved as a folder of files. Its ``flavor`` tells the registry which class can load it."""

    flavor: ClassVar[str]

    def save(self, spark: SparkSession, folder: str) -> None: ...

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self: ...

    def score(self, features: DataFrame, roles: Roles, output: str) -> DataFrame: ...

    def rank(self, features: DataFrame, roles: Roles, output: str) -> DataFrame: ...


Model = TreeModel | FolderModel


def score(
    model: Model,
    features: DataFrame,
    roles: Roles = PASSENGER_ROLES,
    output: str = "predictions",
) -> DataFrame:
    """Add a column with each row's predicted class. The model may use any column except the key and the label."""
    if isinstance(model, FolderModel):
        return model.score(features, roles, output)
    _validate_model_inputs(model, features, roles)
    return features.withColumn(output, model.predict())


def rank(
    model: Model,
    features: DataFrame,
    roles: Roles = PASSENGER_ROLES,
    output: str = "rank_score",
) -> DataFrame:
    """Add a ranking score column that increases with the model's confidence in label 1.

    Uses the most granular output the model provides: a margin, a probability, or else the predicted class.
    """
    if isinstance(model, FolderModel):
        return model.rank(features, roles, output)
    _validate_model_inputs(model, features, roles)
    return features.withColumn(output, margins([model])[0])


def _validate_model_inputs(model: TreeModel, features: DataFrame, roles: Roles) -> None:
    if missing_cols := set(model.inputs) - set(
        feature_columns(features, roles.key, roles.label)
    ):
        raise ValueError(
            f"The model tests {sorted(missing_cols)}, which are not feature columns of this table"
        )


def score_with_udf(
    features: DataFrame,
    load_model: Callable[[], PythonModel],
    roles: Roles = PASSENGER_ROLES,
    output: str = "predictions",
    result_type: str = "double",
    used: Sequence[str] = (),
) -> DataFrame:
    """Add a column with a Python model's prediction for each row.

    ``load_model`` runs once per task and returns a function that takes a pandas DataFrame, such as the
    ``predict`` method of an unpickled estimator. That DataFrame has every column except the key and the label,
    with no imputation. ``result_type`` may also be an array or a struct; see ``predict_with_python_model``.
    If the model is known to read only the ``used`` columns, the others are not sent to Python.
    """
    columns = feature_columns(features, roles.key, roles.label)
    inputs = struct(*[column for column in columns if column in used] or columns)
    return features.withColumn(
        output, predict_with_python_model(load_model, inputs, result_type)
    )


def join_artifacts(
    df: DataFrame,
    artifacts: DataFrame,
    name: str = "artifact",
    run_id_col: str = "run_id",
) -> DataFrame:
    """Join each row to its run's saved model as a struct column, dropping rows whose run has none."""
    return df.join(
        artifacts.select(col("run_id").alias(run_id_col), struct("*").alias(name)),
        run_id_col,
    )


def map_model_batches(
    models_df: DataFrame, process_batch: Callable[[Sequence[Row]], DataFrame]
) -> DataFrame:
    """Call ``process_batch`` on bounded batches of rows from a table of models and union the results."""
    first_rows = models_df.take(MODELS_PER_PASS + 1)
    if len(first_rows) <= MODELS_PER_PASS:
        return process_batch(first_rows)
    batches = batched(materialize(models_df).toLocalIterator(), MODELS_PER_PASS)
    return reduce(
        DataFrame.unionByName, [materialize(process_batch(batch)) for batch in batches]
    )


def attach_model_columns(
    df: DataFrame, models_df: DataFrame, group: Sequence[Row], columns: Sequence[str]
) -> DataFrame:
    """Replace ``position`` with the given columns of the model at that index in the batch ``group``."""
    schema = models_df.select(*columns, lit(0).alias("position")).schema
    metadata_rows = [
        {**{name: row[name] for name in columns}, "position": position}
        for position, row in enumerate(group)
    ]
    return df.join(
        broadcast(create_small_df(df.sparkSession, metadata_rows, schema)), "position"
    ).drop("position")


def score_stored_models(
    features: DataFrame,
    models_df: DataFrame,
    keep: Sequence[str],
    roles: Roles = PASSENGER_ROLES,
    summarize: Callable[[DataFrame], DataFrame] = lambda scored_df: scored_df,
) -> DataFrame:
    """Score every feature row with each stored model (see ``join_artifacts``), using one scan per batch of models.

    Each result row has the ``keep`` columns, the model's columns other than its artifact, and ``prediction``.
    ``summarize`` can aggregate each batch's rows before the batches are unioned.
    """
    metadata_cols = [column for column in models_df.columns if column != "artifact"]

    def score_batch(batch: Sequence[Row]) -> DataFrame:
        models = [TreeModel.from_artifact(row.artifact, roles) for row in batch]
        margins_df = features.select(
            *keep, posexplode(margins(models)).alias("position", "margin")
        )
        predictions_df = margins_df.select(
            *keep, "position", margin_to_class(col("margin")).alias("prediction")
        )
        return summarize(
            attach_model_columns(predictions_df, models_df, batch, metadata_cols)
        )

    return map_model_batches(models_df, score_batch)
