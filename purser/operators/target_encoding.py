"""Target encoding for high-cardinality columns: each category's positive rate, smoothed towards the global rate.

A category with n rows, s of them labelled 1, is encoded as (s + smoothing * p) / (n + smoothing), where p is the
global rate (Micci-Barreca, 2001). To prevent target leakage, training rows are assigned to folds by key, and
each row is encoded using only the other folds.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    crc32,
    isnull,
    lit,
    try_divide,
    when,
)

from purser.functions.values import to_category, is_class
from purser.operators.boosting import TreeSettings, fit_classifier
from purser.operators.features import labelled
from purser.operators.model import TreeModel
from purser.operators.preprocessing import unpivot_categories
from purser.operators.scoring import rank, score
from purser.operators.skew import skew_aware_join
from purser.schemas import PASSENGER_ROLES, Roles
from purser.sources.datasets import create_small_df
from purser.sources.folders import Folder
from purser.sources.scratch import materialize

ENCODINGS_SCHEMA = "feature string, category string, code double"


def code_column(column: str) -> str:
    return f"{column}_code"


class TargetEncoder:
    """Computes target encodings for the given columns in a single pass over the labelled rows.

    The counts stay in a DataFrame and are applied with a join, so a column may have as many categories as rows.
    Null is treated as the category 'missing'. If there are no labelled rows, the global rate defaults to 0.5.
    """

    def __init__(
        self,
        features_df: DataFrame,
        columns: Sequence[str],
        roles: Roles = PASSENGER_ROLES,
        smoothing: float = 10.0,
        n_folds: int = 4,
    ):
        if smoothing < 0 or n_folds < 2:
            raise ValueError(
                f"Encoding takes a smoothing of 0 or more and two folds; got {smoothing} and {n_folds}"
            )
        self.columns = list(columns)
        self._label = col(roles.label)
        self._fold_no = (
            coalesce(crc32(col(roles.key).cast("string")), lit(0)) % n_folds + 1
        ).cast("int")

        # Element k of each array excludes fold k. There is no fold 0, so element 0 covers all rows.
        fold_indices = range(n_folds + 1)
        labelled_df = labelled(features_df, roles).withColumn("fold_no", self._fold_no)
        count_conditions = {"n_rows": lit(True), "n_positive": self._label == 1}
        count_arrays = [
            array(
                *[
                    count_if(condition & (col("fold_no") != fold))
                    for fold in fold_indices
                ]
            ).alias(name)
            for name, condition in count_conditions.items()
        ]
        grouped = unpivot_categories(
            labelled_df, self.columns, ["fold_no", roles.label]
        ).groupBy("feature", "category")
        counts_df = materialize(grouped.agg(*count_arrays))
        n_rows, n_positive = map(col, count_conditions)
        global_rates = counts_df.agg(
            *[
                try_divide(F.sum(n_positive[fold]), F.sum(n_rows[fold]))
                for fold in fold_indices
            ]
        ).first()
        self._rates = [0.5 if rate is None else rate for rate in global_rates]
        encodings = [
            coalesce(
                try_divide(
                    n_positive[fold] + smoothing * rate, n_rows[fold] + smoothing
                ),
                lit(rate),
            )
            for fold, rate in enumerate(self._rates)
        ]
        self._by_fold = counts_df.select(
            "feature", "category", array(*encodings).alias("code")
        )

    def codes(self) -> DataFrame:
        """Return the encodings fitted on all labelled rows, for use with ``apply_target_encodings``.

        The result follows ``ENCODINGS_SCHEMA``. A null category holds the default for unseen categories.
        """
        default_rows = [
            {"feature": column, "code": self._rates[0]} for column in self.columns
        ]
        encodings_df = self._by_fold.withColumn("code", col("code")[0])
        return encodings_df.union(
            create_small_df(encodings_df.sparkSession, default_rows, ENCODINGS_SCHEMA)
        )

    def encode_out_of_fold(self, features_df: DataFrame) -> DataFrame:
        """Add ``fold_no`` and each ``code_column``, encoding labelled rows out of fold and others from all folds.

        Rows with the same key share a fold, so labels cannot leak through duplicate rows.
        """
        excluded_fold = when(is_class(self._label), self._fold_no).otherwise(0)
        joined_df = _join_encodings(
            features_df.withColumn("fold_no", self._fold_no),
            self._by_fold,
            self.columns,
        )
        encoded_columns = map(code_column, self.columns)
        return joined_df.withColumns(
            {
                name: coalesce(name, lit(self._rates))[excluded_fold]
                for name in encoded_columns
            }
        )


def apply_target_encodings(
    features_df: DataFrame, encodings_df: DataFrame
) -> DataFrame:
    """Add a ``code_column`` for each feature in the stored encodings. Use on rows they were not fitted on."""
    defaults = dict(
        sorted(
            encodings_df.filter(isnull("category")).select("feature", "code").collect()
        )
    )
    joined_df = _join_encodings(features_df, encodings_df, list(defaults))
    return joined_df.fillna(
        {code_column(column): default for column, default in defaults.items()}
    )


def _join_encodings(
    features_df: DataFrame, encodings_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    joined_df = features_df.drop(*map(code_column, columns))
    for column in columns:
        lookup_df = (
            encodings_df.filter(col("feature") == column)
            .select("category", "code")
            .toDF("_category", code_column(column))
        )
        join_key = {"_category": to_category(col(column))}
        joined_df = skew_aware_join(
            joined_df.withColumns(join_key),
            lookup_df,
            ["_category"],
            like=features_df.withColumns(join_key),
        )
    return joined_df.drop("_category")


@dataclass(frozen=True)
class EncodedModel:
    """Target encodings and the tree model fitted on them, saved and loaded together."""

    flavor: ClassVar[str] = "target_encoded"
    codes: DataFrame
    trees: TreeModel

    def score(self, features_df: DataFrame, roles: Roles, output: str) -> DataFrame:
        scored_df = score(
            self.trees, apply_target_encodings(features_df, self.codes), roles, output
        )
        return scored_df.select(*dict.fromkeys([*features_df.columns, output]))

    def rank(self, features_df: DataFrame, roles: Roles, output: str) -> DataFrame:
        ranked_df = rank(
            self.trees, apply_target_encodings(features_df, self.codes), roles, output
        )
        return ranked_df.select(*dict.fromkeys([*features_df.columns, output]))

    def save(self, spark: SparkSession, folder: str) -> None:
        self.codes.write.parquet(f"{folder}/codes")
        Folder(spark, folder).publish_text(
            "trees.json", json.dumps(self.trees.to_plain())
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "EncodedModel":
        trees = TreeModel.from_plain(
            json.loads(Folder(spark, folder).read_text("trees.json"))
        )
        return cls(
            spark.read.schema(ENCODINGS_SCHEMA).parquet(f"{folder}/codes"), trees
        )


@dataclass(frozen=True)
class TargetEncodedTreeEstimator:
    """A boosted tree estimator that target-encodes each of ``columns`` as one feature, regardless of cardinality."""

    needs_key: ClassVar[bool] = True
    columns: Sequence[str]
    roles: Roles = PASSENGER_ROLES
    settings: TreeSettings = TreeSettings()
    smoothing: float = 10.0

    @property
    def encoded_roles(self) -> Roles:
        one_hot_columns = tuple(
            name for name in self.roles.categorical if name not in self.columns
        )
        return replace(
            self.roles,
            categorical=one_hot_columns,
            numeric=(*self.roles.numeric, *map(code_column, self.columns)),
        )

    def fit(self, df: DataFrame) -> EncodedModel:
        encoder = TargetEncoder(df, self.columns, self.roles, self.smoothing)
        trees = fit_classifier(
            encoder.encode_out_of_fold(df), self.encoded_roles, self.settings
        )
        return EncodedModel(encoder.codes(), trees)
