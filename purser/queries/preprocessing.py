"""Queries that split the feature rows and preprocess them into classifier input vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from purser.functions.values import nan_to_null
from purser.operators import splitting
from purser.operators.features import labelled
from purser.operators.preprocessing import (
    Preprocessor,
    encode_binary_flags,
    impute_constant,
    impute_mode,
)
from purser.operators.validation import select_labelled_rows
from purser.queries.inputs import delivered_features, loaded_features
from purser.schemas import PASSENGER_ROLES as ROLES
from purser.sources.scratch import materialize
from purser.sources.warehouse import Warehouse


def _fit_preprocessor(spark: SparkSession, folder: str) -> Preprocessor:
    return Preprocessor.fit(labelled(loaded_features(spark, folder)), ROLES)


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each labelled row to a split, holding out exactly 25% (rounded up) for testing."""
    split_df = splitting.holdout_split(
        select_labelled_rows(loaded_features(spark, folder))
    )
    return split_df.select(ROLES.key, "pclass", ROLES.label, "split_name")


def impute_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing categorical values and encode the binary flag as a number."""
    features_df = loaded_features(spark, folder).select(
        ROLES.key, *ROLES.categorical, *ROLES.binary
    )
    return encode_binary_flags(
        impute_constant(features_df, ROLES.categorical), ROLES.binary
    )


def impute_numeric_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Flag missing age and rounded fare values and impute them with the mode of the labelled rows."""
    features_df = loaded_features(spark, folder)
    missing_flags = {"age_missing": "age", "fare_missing": "fare_rounded"}
    flagged_df = features_df.withColumns(
        {
            flag: nan_to_null(col(column)).isNull()
            for flag, column in missing_flags.items()
        }
    )
    return impute_mode(flagged_df, ROLES.numeric, labelled(features_df)).select(
        ROLES.key, *ROLES.numeric, *missing_flags
    )


def one_hot_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category in the labelled rows with its index in the feature vector."""
    return _fit_preprocessor(spark, folder).vocabulary


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each feature row as a sparse feature vector."""
    features_df = materialize(
        loaded_features(spark, folder).select(ROLES.key, *ROLES.inputs, ROLES.label)
    )
    return (
        Preprocessor.fit(labelled(features_df), ROLES)
        .encode(features_df, [ROLES.key])
        .drop("n_unseen")
    )


def encode_new_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Encode newly delivered passenger records with a preprocessor that has been saved and reloaded."""
    warehouse = Warehouse.scratch(spark)
    warehouse.overwrite(_fit_preprocessor(spark, folder).slots, "preprocessing")
    return Preprocessor(ROLES, warehouse.read("preprocessing")).encode(
        delivered_features(spark, folder), [ROLES.key]
    )
