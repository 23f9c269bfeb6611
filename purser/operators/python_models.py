"""Fit Python models and store them as files that Spark distributes to the executors."""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar
from uuid import uuid4

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, pmod

from purser.functions.python_models import (
    VotingEnsemble,
    PythonModel,
    RateLookupModel,
    make_model_loader,
    make_ensemble_member_fitter,
    make_ranking_model_loader,
)
from purser.functions.values import is_class
from purser.operators.scoring import score_with_udf
from purser.operators.splitting import SEED, SORT_KEY_COLUMN, add_random_sort_keys
from purser.schemas import PASSENGER_ROLES, Roles
from purser.sources.folders import Folder
from purser.sources.scratch import create_app_scoped_folder, scratch_scope

_INPUTS_FILE = "inputs.json"


@dataclass(frozen=True)
class ModelFile:
    """A pickled Python model in a shared folder: a function of a pandas DataFrame, or an object with ``predict``.

    Each executor downloads the file to local disk once. The model is never embedded in a row, query plan or
    broadcast, so its size is limited only by worker memory. Only scoring tasks unpickle it, which executes its code.
    If the model declares all its inputs in ``input_columns``, they are stored as ``inputs`` and only those are sent.
    """

    flavor: ClassVar[str] = "python"
    folder: str
    name: str
    inputs: tuple[str, ...] = ()

    @classmethod
    def of(cls, spark: SparkSession, model: Any) -> "ModelFile":
        """Pickle a model to a file that exists for the lifetime of the Spark application."""
        model_file = cls(
            create_app_scoped_folder(spark),
            _new_model_filename(),
            tuple(getattr(model, "input_columns", ())),
        )
        with Folder(spark, model_file.folder).create(model_file.name) as file:
            cloudpickle.dump(model, file)
        return model_file

    def save(self, spark: SparkSession, folder: str) -> None:
        Folder(spark, self.folder).copy(
            self.name, Folder(spark, folder), _new_model_filename()
        )
        if self.inputs:
            Folder(spark, folder).publish_text(_INPUTS_FILE, json.dumps(self.inputs))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ModelFile":
        filenames = Folder(spark, folder).names()
        inputs = (
            json.loads(Folder(spark, folder).read_text(_INPUTS_FILE))
            if _INPUTS_FILE in filenames
            else ()
        )
        return cls(
            folder,
            [name for name in filenames if name.endswith(".pickle")][0],
            tuple(inputs),
        )

    def loader(
        self, spark: SparkSession, method: str = "predict"
    ) -> Callable[[], PythonModel]:
        """Distribute the model file and return a ``score_with_udf`` loader for the given model method."""
        Folder(spark, self.folder).distribute(self.name)
        return make_model_loader(self.name, method)

    def score(self, features: DataFrame, roles: Roles, output: str) -> DataFrame:
        return score_with_udf(
            features,
            self.loader(features.sparkSession),
            roles,
            output,
            used=self.inputs,
        )

    def rank(self, features: DataFrame, roles: Roles, output: str) -> DataFrame:
        Folder(features.sparkSession, self.folder).distribute(self.name)
        return score_with_udf(
            features,
            make_ranking_model_loader(self.name),
            roles,
            output,
            used=self.inputs,
        )

    def probabilities(
        self,
        features: DataFrame,
        roles: Roles = PASSENGER_ROLES,
        output: str = "probabilities",
    ) -> DataFrame:
        """Add an array column with the model's ``predict_proba`` output for each row."""
        loader = self.loader(features.sparkSession, "predict_proba")
        return score_with_udf(
            features, loader, roles, output, "array<double>", self.inputs
        )


def _new_model_filename() -> str:
    # Spark stores all distributed files in one directory, so filenames must be unique.
    return f"model-{uuid4().hex}.pickle"


@dataclass(frozen=True)
class MajorityEstimator:
    """A baseline that predicts the majority label for each combination of values, or 0 if tied or unseen.

    Spark aggregates all labelled rows; only the groups, at most ``max_groups``, are collected into the model.
    """

    columns: Sequence[str]
    label: str = PASSENGER_ROLES.label
    max_groups: int = 1_000_000

    def fit(self, df: DataFrame) -> RateLookupModel:
        grouped = df.filter(is_class(col(self.label))).groupBy(*self.columns)
        rates = (
            grouped.agg(avg(self.label).alias("rate"))
            .limit(self.max_groups + 1)
            .toArrow()
        )
        if len(rates) > self.max_groups:
            raise ValueError(
                f"{', '.join(self.columns)} have more than {self.max_groups} combinations of values"
            )
        return RateLookupModel(rates)


@dataclass(frozen=True)
class LocalEstimator:
    """Trains a single-node estimator with pandas-based ``fit(X, y)`` and ``predict(X)`` on the executors.

    Up to ``rows_per_fit`` rows, a single model is fitted. Larger inputs are split randomly into partitions of about
    that size, and one copy is fitted per partition to form a voting ensemble. All rows are used up to ``max_fits``
    partitions; a larger table is downsampled to that many to bound the model size.
    """

    estimator: Any
    label: str = PASSENGER_ROLES.label
    rows_per_fit: int = 1_000_000
    max_fits: int = 32

    def fit(self, df: DataFrame) -> Any:
        with scratch_scope():
            keyed_df, n_rows = add_random_sort_keys(
                df.filter(is_class(col(self.label))), SEED + 1
            )
            if not n_rows:
                raise ValueError(
                    f"There are no rows with {self.label} 0 or 1 to learn from"
                )
            n_partitions = math.ceil(n_rows / self.rows_per_fit)
            assigned_df = keyed_df.withColumn(
                "_member", pmod(SORT_KEY_COLUMN, lit(n_partitions)).cast("int")
            )
            sampled_df = assigned_df.filter(
                col("_member") < self.max_fits
            ).withColumnRenamed(SORT_KEY_COLUMN, "_draw")
            member_groups = sampled_df.repartitionById(
                min(n_partitions, self.max_fits), "_member"
            ).groupBy("_member")
            fitted_df = member_groups.applyInArrow(
                make_ensemble_member_fitter(self.estimator, self.label),
                "pickled binary",
            )
            members = [cloudpickle.loads(row.pickled) for row in fitted_df.collect()]
        return members[0] if len(members) == 1 else VotingEnsemble(members)
