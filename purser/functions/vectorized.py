"""Vectorized Arrow UDFs for tree ensemble inference and bootstrap resampling.

This module is pickled by value and imports nothing from this package, so executors need NumPy,
pandas and PyArrow but do not need Purser installed.
"""

import sys
from collections.abc import Callable, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A tree maps each node ID to (feature, category, threshold, leaf_value).
Tree = Mapping[int, tuple]
Forest = tuple[Sequence[Tree], Mapping[str, float]]


def predict_margins(
    forests: Sequence[Forest], features: Column, cumulative: bool = False
) -> Column:
    """Return an array with the margin of each forest (trees and fill values) for a struct of features.

    With ``cumulative``, the array holds the running margin after every tree. A split condition shared
    by several nodes or forests is evaluated once per batch.
    """

    @arrow_udf("array<double>")
    def margins_udf(batch: pa.Array) -> pa.Array:
        evaluate_split = make_split_evaluator(batch)
        margins = []
        for trees, fill_values in forests:
            margin = np.zeros(len(batch))
            for tree in trees:
                margin = margin + _predict_leaf_values(
                    tree, fill_values, evaluate_split
                )
                if cumulative:
                    margins.append(margin)
            if not cumulative:
                margins.append(margin)
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(margins)
        return pa.ListArray.from_arrays(
            offsets, np.array(margins, dtype=float).T.ravel()
        )

    return margins_udf(features)


def predict_selected_forest_margin(
    forests: Sequence[Forest], forest_index: Column, features: Column
) -> Column:
    """Return each row's margin, evaluating only the forest at its zero-based ``forest_index``."""

    @arrow_udf("double")
    def margin_udf(forest_indices: pa.Array, batch: pa.Array) -> pa.Array:
        result = np.zeros(len(batch))
        for index, (trees, fill_values) in enumerate(forests):
            mask = forest_indices.to_numpy() == index
            evaluate_split = make_split_evaluator(batch.filter(mask))
            result[mask] = sum(
                _predict_leaf_values(tree, fill_values, evaluate_split)
                for tree in trees
            )
        return pa.array(result)

    return margin_udf(forest_index, features)


def make_split_evaluator(batch: pa.StructArray) -> Callable[..., np.ndarray]:
    """Return a memoized function that computes a boolean mask of the rows satisfying a split condition."""

    @cache
    def get_values(feature: str) -> np.ndarray:
        return batch.field(feature).to_numpy(zero_copy_only=False)

    @cache
    def evaluate_split(
        feature: str, category: str | None, threshold: float | None, default_right: bool
    ) -> np.ndarray:
        if category is not None:
            return pc.equal(batch.field(feature), category).to_numpy(
                zero_copy_only=False
            )
        # Missing values are NaN here and fail both comparisons, so they take the same branch as the fill value.
        return (
            ~(get_values(feature) < threshold)
            if default_right
            else get_values(feature) >= threshold
        )

    return evaluate_split


def _predict_leaf_values(
    tree: Tree,
    fill_values: Mapping[str, float],
    evaluate_split: Callable[..., np.ndarray],
) -> np.ndarray:
    # Each node makes three passes over the per-row leaf indices, so use the smallest dtype that fits the tree.
    leaf_values = []
    index_dtype = np.min_scalar_type(len(tree)).type

    def get_leaf_indices(node_id: int):
        feature, category, threshold, leaf_value = tree[node_id]
        if feature is None:
            leaf_values.append(leaf_value)
            return index_dtype(len(leaf_values) - 1)
        left = get_leaf_indices(2 * node_id)
        right = get_leaf_indices(2 * node_id + 1)
        default_right = category is None and fill_values.get(feature, 0.0) >= threshold
        return left + evaluate_split(feature, category, threshold, default_right).view(
            np.uint8
        ) * (right - left)

    leaf_indices = get_leaf_indices(1)
    return np.array(leaf_values).take(leaf_indices)


def bootstrap_f1_stddev(confusion_counts: Column, n_resamples: int) -> Column:
    """Return the bootstrap standard deviation of the weighted F1 score from an array of confusion matrix counts.

    The counts are in the order true positive, false positive, false negative, true negative.
    Sampling n rows with replacement is equivalent to one multinomial draw over these counts, for any n.
    """

    def compute_stddev(counts: np.ndarray) -> float:
        n_rows = counts.sum()
        tp, fp, fn, tn = (
            np.random.default_rng(counts)
            .multinomial(n_rows, counts / n_rows, n_resamples)
            .T
        )
        positive_f1 = 2 * tp / np.maximum(2 * tp + fp + fn, 1)
        negative_f1 = 2 * tn / np.maximum(2 * tn + fp + fn, 1)
        return (((tp + fn) * positive_f1 + (tn + fp) * negative_f1) / n_rows).std(
            ddof=1
        )

    @arrow_udf("double")
    def stddev_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_stddev(counts)
                for counts in batch.flatten().to_numpy().reshape(-1, 4)
            ],
            pa.float64(),
        )

    return stddev_udf(confusion_counts)
