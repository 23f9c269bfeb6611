"""Build the wide feature table from the ticket, demographic and outcome sources."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from purser.functions.text import (
    first_char,
    extract_first_letters,
    extract_title,
    extract_parenthesized,
    presence_flag,
    token_count,
)
from purser.functions.values import is_class, nan_to_null, round_to_integer
from purser.operators.skew import left_join_all
from purser.schemas import DEMOGRAPHICS, PASSENGER_ROLES, Roles


def ticket_features(tickets: DataFrame) -> DataFrame:
    """Replace ``ticket`` and ``cabin`` with their derived features, and add the rounded fare."""
    cabin = col("cabin")
    derived_columns = {
        "ticket_chars": extract_first_letters(col("ticket")),
        "cabin_char": first_char(cabin),
        "cabin_multi": token_count(cabin),
        "fare_rounded": round_to_integer(col("fare")),
    }
    return tickets.withColumns(derived_columns).drop("ticket", "cabin")


def demographic_features(
    demographics: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the demographic columns, convert NaN ages to null, and add the title, secondary name and its flag.

    Other input columns are dropped unless they are listed in ``keep``.
    """
    name = col("full_name")
    return demographics.select(
        *keep,
        "passenger_id",
        name,
        "sex",
        nan_to_null(col("age")).alias("age"),
        "sibsp",
        extract_title(name).alias("name_prefix"),
        extract_parenthesized(name).alias("name_secondary"),
    ).withColumn("name_multiple", presence_flag(col("name_secondary")))


def derive_joined_features(joined_df: DataFrame, has_demographics: Column) -> DataFrame:
    """Derive both feature groups for rows that already contain the ticket and demographic columns."""
    ticket_features_df = ticket_features(joined_df)
    passthrough_columns = [
        column
        for column in ticket_features_df.columns
        if column not in DEMOGRAPHICS.column_names
    ]
    # Without a demographics record, all its features must be null, including the flag that is '0' for a null name.
    name_multiple = when(has_demographics, col("name_multiple"))
    return demographic_features(
        ticket_features_df, keep=passthrough_columns
    ).withColumn("name_multiple", name_multiple)


def join_features(
    base_df: DataFrame, feature_groups: Sequence[DataFrame], key: str
) -> DataFrame:
    """Left-join feature groups to the base DataFrame. Null keys never match, and duplicate keys multiply rows."""
    return left_join_all(base_df, feature_groups, key)


def build_feature_rows(
    tickets: DataFrame, demographics: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Build the feature table rows. Features are derived before the join, so an unmatched group is all null."""
    return join_features(
        ticket_features(tickets),
        [demographic_features(demographics), outcomes],
        "passenger_id",
    )


def feature_columns(features: DataFrame, key: str, label: str) -> list[str]:
    """Return all column names except the key and the label, in table order. The label need not be present."""
    return [column for column in features.columns if column not in (key, label)]


def labelled(features: DataFrame, roles: Roles = PASSENGER_ROLES) -> DataFrame:
    """Return the rows usable for training or evaluation: those whose label is 0 or 1."""
    return features.filter(is_class(col(roles.label)))


def count_cells(
    df: DataFrame, roles: Roles = PASSENGER_ROLES, by: Sequence[str] = ()
) -> DataFrame:
    """Group rows by ``by``, the model inputs and the label into cells, with the row count as ``weight``.

    A model cannot distinguish rows within a cell, so training and evaluating on the weighted cells is exact.
    The lower the cardinality of the inputs, the greater the reduction.
    """
    return df.groupBy(*by, *roles.inputs, roles.label).agg(count("*").alias("weight"))
