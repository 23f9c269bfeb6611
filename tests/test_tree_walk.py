"""Tests for vectorized tree traversal over a batch of rows."""

import numpy as np
import pytest

from purser.functions.vectorized import _predict_leaf_values


def build_identity_tree(depth):
    """Build a perfect binary tree that maps each integer in ``range(2**depth)`` to itself."""
    tree = {
        2**depth + value: (None, None, None, float(value)) for value in range(2**depth)
    }
    for node_no in range(1, 2**depth):
        threshold = ((2 * node_no + 1) << (depth - node_no.bit_length())) - 2**depth
        tree[node_no] = ("x", None, float(threshold), None)
    return tree


@pytest.mark.parametrize(("depth", "n_bytes"), [(5, 1), (7, 1), (9, 2)])
def test_leaf_indices_use_smallest_sufficient_dtype(depth, n_bytes):
    values, item_sizes = np.arange(2**depth), set()

    class ItemSizeSpy(np.ndarray):
        def __mul__(self, other):
            product = np.asarray(self) * other
            item_sizes.add(product.itemsize)
            return product

    leaf_values = _predict_leaf_values(
        build_identity_tree(depth),
        {},
        lambda *split: (values >= split[2]).view(ItemSizeSpy),
    )
    assert leaf_values.tolist() == values.tolist()
    assert item_sizes == {n_bytes}
