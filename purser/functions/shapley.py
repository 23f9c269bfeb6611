"""Exact SHAP values for tree models on Arrow batches (Lundberg et al., 2020, weighted by node cover).

A tree's expected output is a sum over its leaves. Each leaf's term is a product with one factor per feature on
its path: for a known feature, 1 if the row follows the path and 0 if not; for an unknown one, the fraction of
rows that follow it. A leaf's contributions therefore depend only on which features' split conditions the row
satisfies, and can be precomputed in a lookup table.
"""

import sys
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from math import prod

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from purser.functions.vectorized import Forest, Tree, make_split_evaluator

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of rows that reach each node, keyed by (tree index, node number).
Covers = Mapping[tuple[int, int], int]


def _iter_leaf_paths(tree: Tree) -> Iterator[tuple[int, list[int]]]:
    """Yield each leaf's node number and the nodes on its path, excluding the root."""
    for leaf, (feature, *_) in tree.items():
        if feature is None:
            yield leaf, [
                leaf >> levels_up for levels_up in range(leaf.bit_length() - 1)
            ]


def _child_branch_mask(
    tree: Tree,
    fill_values: Mapping[str, float],
    evaluate_split: Callable[..., np.ndarray],
    child: int,
) -> np.ndarray:
    """Return a mask of the rows that the parent's split would route to ``child``."""
    feature, category, threshold, _ = tree[child // 2]
    split_mask = evaluate_split(
        feature,
        category,
        threshold,
        category is None and fill_values.get(feature, 0.0) >= threshold,
    )
    return split_mask if child % 2 else ~split_mask


def compute_node_covers(forest: Forest, df: DataFrame, inputs: Column) -> Covers:
    """Count the rows that reach each node, aggregating within partitions so only counts are shuffled."""
    trees, fill_values = forest

    def count_covers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        covers = Counter()
        for batch in batches:
            evaluate_split = make_split_evaluator(batch["inputs"])
            for tree_idx, tree in enumerate(trees):
                node_masks = {1: np.ones(len(batch), bool)}
                for node in sorted(tree)[1:]:
                    node_masks[node] = node_masks[node // 2] & _child_branch_mask(
                        tree, fill_values, evaluate_split, node
                    )
                covers.update(
                    {
                        (tree_idx, node): int(mask.sum())
                        for node, mask in node_masks.items()
                    }
                )
        if covers:
            records = [
                {"tree": tree, "node": node, "n": n}
                for (tree, node), n in covers.items()
            ]
            yield pa.RecordBatch.from_pylist(records)

    counts_df = df.select(inputs.alias("inputs")).mapInArrow(
        count_covers, "tree bigint, node bigint, n bigint"
    )
    return {
        (tree, node): n
        for tree, node, n in counts_df.groupBy("tree", "node").sum("n").collect()
    }


def _cover_fraction(covers: Covers, tree_idx: int, child: int) -> float:
    parent_cover = covers.get((tree_idx, child // 2))
    return covers[tree_idx, child] / parent_cover if parent_cover else 0.5


def base_margin(forest: Forest, covers: Covers) -> float:
    """Return the SHAP base value: the expected margin when no features are known."""
    return sum(
        tree[leaf][3] * prod(_cover_fraction(covers, tree_idx, node) for node in path)
        for tree_idx, tree in enumerate(forest[0])
        for leaf, path in _iter_leaf_paths(tree)
    )


def _compute_leaf_shap_values(
    cover_fractions: np.ndarray, path_matches: np.ndarray
) -> np.ndarray:
    """Compute the Shapley values of a leaf's product term for each row of 0/1 indicators in ``path_matches``.

    Each value is an integral over the probability that any other feature is known, which Gauss-Legendre
    quadrature evaluates exactly.
    """
    points, weights = np.polynomial.legendre.leggauss(len(cover_fractions) // 2 + 1)
    p_known = (points[:, None, None] + 1) / 2
    factors = p_known * path_matches + (1 - p_known) * cover_fractions
    integrals = [
        np.delete(factors, i, axis=2).prod(axis=2).T @ weights / 2
        for i in range(len(cover_fractions))
    ]
    return (path_matches - cover_fractions) * np.column_stack(integrals)


def compute_shap_values(
    forest: Forest, covers: Covers, inputs: Column, feature_names: Sequence[str]
) -> Column:
    """Return an array column with each named feature's contribution to the row's margin."""
    trees, fill_values = forest

    @arrow_udf("array<double>")
    def shap_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        leaf_tables = []
        for tree_idx, tree in enumerate(trees):
            for leaf, path in _iter_leaf_paths(tree) if len(tree) > 1 else ():
                nodes_by_feature = {
                    name: nodes
                    for name in feature_names
                    if (nodes := [node for node in path if tree[node // 2][0] == name])
                }
                cover_fractions = np.array(
                    [
                        prod(_cover_fraction(covers, tree_idx, node) for node in nodes)
                        for nodes in nodes_by_feature.values()
                    ]
                )
                patterns = (
                    np.arange(2 ** len(nodes_by_feature))[:, None]
                    >> np.arange(len(nodes_by_feature))
                    & 1
                )
                leaf_tables.append(
                    (
                        tree,
                        nodes_by_feature,
                        tree[leaf][3]
                        * _compute_leaf_shap_values(cover_fractions, patterns).T,
                    )
                )
        for batch in batches:
            evaluate_split, shap_values = make_split_evaluator(batch), {
                name: np.zeros(len(batch)) for name in feature_names
            }
            for tree, nodes_by_feature, lookup_table in leaf_tables:
                path_matches = [
                    np.all(
                        [
                            _child_branch_mask(tree, fill_values, evaluate_split, node)
                            for node in nodes
                        ],
                        0,
                    )
                    for nodes in nodes_by_feature.values()
                ]
                pattern_idx = 2 ** np.arange(len(nodes_by_feature)) @ path_matches
                for name, contributions in zip(nodes_by_feature, lookup_table):
                    shap_values[name] += contributions[pattern_idx]
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(feature_names)
            yield pa.ListArray.from_arrays(
                offsets, np.column_stack(list(shap_values.values())).ravel()
            )

    return shap_udf(inputs)
