"""Executor-side support for Python models: Arrow batch inference, model loading and a few simple models.

Like ``vectorized``, this module is pickled by value, so a saved model can be unpickled without this package.
"""

import copy
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PythonModel = Callable[[pd.DataFrame], Any]


def predict_with_python_model(
    load_model: Callable[[], PythonModel], inputs: Column, result_type: str = "double"
) -> Column:
    """Apply a Python model to a struct column of features, loading the model once per task.

    The model receives Arrow-backed pandas DataFrames, which keep null and NaN distinct. For a scalar
    ``result_type`` it must return one value per row; for an array type, a matrix, a DataFrame or one list per
    row; and for a struct type, a DataFrame or mapping with one such result per field name.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            pdf = pa.RecordBatch.from_struct_array(batch).to_pandas(
                types_mapper=pd.ArrowDtype
            )
            predictions = _to_arrow_array(model(pdf), arrow_type)
            if len(predictions) != len(batch):
                raise ValueError(
                    f"The model gave {len(predictions)} answers for {len(batch)} rows"
                )
            yield predictions

    return predict(inputs)


def _to_arrow_array(predictions: Any, arrow_type: pa.DataType) -> pa.Array:
    if pa.types.is_struct(arrow_type):
        fields = list(arrow_type)
        return pa.StructArray.from_arrays(
            [_to_arrow_array(predictions[field.name], field.type) for field in fields],
            fields=fields,
        )
    if isinstance(predictions, np.ndarray | pd.DataFrame):
        matrix = np.asarray(predictions)
        if pa.types.is_list(arrow_type) and matrix.ndim == 2:
            offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
            return pa.ListArray.from_arrays(
                offsets,
                _to_arrow_array(matrix.ravel(), arrow_type.value_type),
                arrow_type,
            )
        predictions = matrix.ravel()
    values = pa.array(predictions)
    return (
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    ).cast(arrow_type)


def make_model_loader(file_name: str, method: str) -> Callable[[], PythonModel]:
    """Return a loader for a method of a pickled model in ``SparkFiles``. A plain function is used as ``predict``."""

    def load() -> PythonModel:
        model = _load_spark_file(file_name)
        return (
            getattr(model, method, model)
            if method == "predict"
            else getattr(model, method)
        )

    return load


def make_ranking_model_loader(file_name: str) -> Callable[[], PythonModel]:
    """Like ``make_model_loader``, but output the class 1 probability, falling back to the predicted class."""

    def load() -> PythonModel:
        model = _load_spark_file(file_name)
        if hasattr(model, "predict_proba"):
            return lambda pdf: np.asarray(model.predict_proba(pdf), float)[:, 1]
        return getattr(model, "predict", model)

    return load


def _load_spark_file(file_name: str) -> Any:
    with open(SparkFiles.get(file_name), "rb") as file:
        return cloudpickle.load(file)


def load_priority_rule() -> PythonModel:
    """Return a rule-based baseline that predicts survival for children and for women in first or second class."""

    def predict_survival(passengers: pd.DataFrame) -> pd.Series:
        is_child = (passengers["age"] < 13).fillna(False)
        is_female = (passengers["sex"] == "female").fillna(False)
        return is_child | (is_female & passengers["pclass"].isin(["1", "2"]))

    return predict_survival


class RateLookupModel:
    """Predicts from a lookup table of key columns and their positive ``rate``. Nulls match; unseen keys get 0.5."""

    def __init__(self, rates: pa.Table):
        self.rates = rates.to_pandas(types_mapper=pd.ArrowDtype)
        self.input_columns = list(self.rates.columns.drop("rate"))

    def predict_proba(self, pdf: pd.DataFrame) -> np.ndarray:
        key_dtypes = self.rates.dtypes.drop("rate").to_dict()
        joined_pdf = (
            pdf[list(key_dtypes)]
            .astype(key_dtypes)
            .merge(self.rates, "left", list(key_dtypes))
        )
        rates = joined_pdf["rate"].fillna(0.5).to_numpy(float)
        return np.column_stack([1 - rates, rates])

    def predict(self, pdf: pd.DataFrame) -> np.ndarray:
        return self.predict_proba(pdf)[:, 1] > 0.5


class VotingEnsemble:
    """Predicts the class by majority vote (ties give 0) and probabilities by averaging over the members."""

    def __init__(self, members: Sequence):
        self.members = members

    @property
    def predict_proba(self) -> PythonModel:
        """Available only if every member implements ``predict_proba``."""
        methods = [member.predict_proba for member in self.members]
        return lambda pdf: np.mean(
            [np.asarray(method(pdf), float) for method in methods], axis=0
        )

    def predict(self, pdf: pd.DataFrame) -> np.ndarray:
        return (
            np.mean(
                [np.asarray(member.predict(pdf), float) for member in self.members],
                axis=0,
            )
            > 0.5
        )


def make_ensemble_member_fitter(
    estimator: Any, label_col: str
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that fits and pickles a copy of the estimator on one ``_member`` group, sorted by ``_draw``."""

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("_draw")
        member = copy.deepcopy(estimator)
        features = table.drop_columns([label_col, "_member", "_draw"]).to_pandas(
            types_mapper=pd.ArrowDtype
        )
        member.fit(features, table[label_col].to_pandas())
        return pa.table({"pickled": [cloudpickle.dumps(member)]})

    return fit
