"""Column helpers for rounding, missing values and class labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, nanvl, rint, when

MISSING_CATEGORY = "missing"


def round_to_integer(number: Column) -> Column:
    """Round to the nearest integer, with ties away from zero. Null, NaN and infinities are unchanged."""
    return F.round(number, 0)


def round_metric(score: Column) -> Column:
    """Round to two decimal places, with ties to even.

    A score within 1e-9 of a midpoint is treated as a tie, so floating-point summation order
    cannot change a promotion decision.
    """
    hundredths = score * 100
    midpoint = floor(hundredths) + 0.5
    return (
        rint(when(F.abs(hundredths - midpoint) <= 1e-7, midpoint).otherwise(hundredths))
        / 100
    )


def nan_to_null(number: Column) -> Column:
    return nanvl(number, lit(None))


def to_category(value: Column, fill_value: str = MISSING_CATEGORY) -> Column:
    """Cast to string and replace null with ``fill_value``. All other values, including '', are preserved."""
    return coalesce(value.cast("string"), lit(fill_value))


def to_double(value: Column) -> Column:
    """Cast a value of any type to double, returning null for NaN and non-numeric values."""
    return nan_to_null(value.try_cast("double"))


def to_flag(value: Column) -> Column:
    """Cast a 0/1 flag of any type to double, treating null as 0."""
    return coalesce(to_double(value), lit(0.0))


def is_class(value: Column) -> Column:
    """Check whether a label or prediction is 0 or 1. Any other value, including null and NaN, means unknown."""
    return value.isin(0, 1)
