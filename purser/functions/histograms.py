"""Per-partition steps of histogram-based boosting: pack binned samples, build histograms and update margins.

Like ``vectorized``, this module is pickled by value when sent to the executors.
"""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Per-sample arrays: ``bins`` (one row per feature), ``margins`` (one row per margin), ``label``, ``weight`` and
# ``learns`` (the training mask).
Block = dict[str, np.ndarray]
# A split node is (feature index, first bin, last bin) and routes samples in that range to its odd-numbered child.
# A leaf node is its output value.
BinnedTree = dict[int, tuple[int, int, int] | float]
# Maps (labels, weights, margins, margin index) to the per-sample targets and weights for that margin's tree.
ResidualFunction = Callable[
    [np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]
]

_BATCHES_PER_BLOCK = 12
# Gradient quantization: fine enough not to affect leaf values, coarse enough to make sums independent of task order.
_GRADIENT_STEPS = 2**24


def make_block_packer(
    bin_edges: Mapping[int, tuple[int, np.ndarray]], n_bins: int
) -> Callable:
    """Return a function that pickles rows into blocks. ``bin_edges`` holds each numeric feature's offset and edges."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, _BATCHES_PER_BLOCK):
            table = pa.Table.from_batches(batch_group)
            block = {
                name: table[name].to_numpy() for name in ("label", "weight", "learns")
            }
            features, margins = (
                [column.to_numpy() for column in table[name].flatten()]
                for name in ("inputs", "margins")
            )
            for feature_idx, (first_bin, edges) in bin_edges.items():
                features[feature_idx] = first_bin + np.searchsorted(
                    edges, features[feature_idx]
                )
            block |= {
                "bins": np.array(features).astype(np.min_scalar_type(n_bins)),
                "margins": np.array(margins),
            }
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    return pack_blocks


def unpacked(row: Sequence[bytes]) -> Block:
    return pickle.loads(row[0])


def make_histogram_builder(
    trees: Sequence[BinnedTree],
    nodes: Sequence[tuple[int, int]],
    residual_fn: ResidualFunction,
    n_bins: int,
):
    """Return a function that sums weights and weighted targets by bin for each (margin, open node) in ``nodes``."""
    node_to_index = {node: i for i, node in enumerate(nodes)}

    def build_histograms(blocks: Iterable[Block]) -> Iterator[np.ndarray]:
        histograms = np.zeros((len(nodes), 2, n_bins))
        for block in blocks:
            for margin_no in {margin_no for margin_no, _ in nodes}:
                for node_no, sample_indices in _iter_leaf_assignments(
                    trees[margin_no], block["bins"], np.flatnonzero(block["learns"])
                ):
                    if (
                        histogram_idx := node_to_index.get((margin_no, node_no))
                    ) is not None:
                        node_arrays = [
                            block[name].take(sample_indices, axis=-1)
                            for name in ("label", "weight", "margins")
                        ]
                        targets, weights = residual_fn(*node_arrays, margin_no)
                        targets = targets * weights
                        for feature_bins in block["bins"]:
                            sample_bins = feature_bins.take(sample_indices).astype(
                                np.intp
                            )
                            histograms[histogram_idx, 0] += np.bincount(
                                sample_bins, weights, n_bins
                            )
                            histograms[histogram_idx, 1] += np.bincount(
                                sample_bins, targets, n_bins
                            )
        yield histograms

    return build_histograms


def make_margin_updater(trees: Sequence[BinnedTree]) -> Callable[[Block], Block]:
    """Return a function that adds each tree's leaf values to the corresponding margin of a block."""

    def update_margins(block: Block) -> Block:
        margins = block["margins"].copy()
        for margin, tree in zip(margins, trees):
            for node_no, sample_indices in _iter_leaf_assignments(
                tree, block["bins"], np.arange(len(margin))
            ):
                margin[sample_indices] += tree[node_no]
        return block | {"margins": margins}

    return update_margins


def _iter_leaf_assignments(
    tree: BinnedTree, bins: np.ndarray, sample_indices: np.ndarray, node_no: int = 1
) -> Iterator[tuple[int, np.ndarray]]:
    if not isinstance(tree[node_no], tuple):
        yield node_no, sample_indices
        return
    feature_idx, first_bin, last_bin = tree[node_no]
    sample_bins = bins[feature_idx].take(sample_indices)
    in_range = (sample_bins >= first_bin) & (sample_bins <= last_bin)
    yield from _iter_leaf_assignments(
        tree, bins, sample_indices.compress(~in_range), 2 * node_no
    )
    yield from _iter_leaf_assignments(
        tree, bins, sample_indices.compress(in_range), 2 * node_no + 1
    )


def loss_sums(block: Block) -> np.ndarray:
    """Return the first margin's weighted log loss and the total weight, for training and then held-out samples."""
    losses = block["weight"] * np.logaddexp(
        0, (1 - 2 * block["label"]) * block["margins"][0]
    )
    return np.array(
        [
            [losses[mask].sum(), block["weight"][mask].sum()]
            for mask in (block["learns"], ~block["learns"])
        ]
    )


def make_newton_residual_fn(
    max_step: int, hessian_scale: int, target_scale: int
) -> ResidualFunction:
    """Return a function computing Newton targets (residual / Hessian), weighted by the Hessian.

    A single margin is treated as the margin of class 1, with class 0 fixed at zero.
    """

    def compute_residuals(
        label: np.ndarray, weight: np.ndarray, margins: np.ndarray, margin_no: int
    ):
        if len(margins) == 1:
            margins = np.array([np.zeros(len(label)), margins[0]])
            margin_no = 1
        exp_margins = np.exp(margins - margins.max(axis=0))
        residual = (label == margin_no) - exp_margins[margin_no] / exp_margins.sum(
            axis=0
        )
        abs_residual = np.abs(residual)
        hessian = (
            np.floor(
                np.maximum(abs_residual * (1 - abs_residual), abs_residual / max_step)
                * hessian_scale
            )
            + 1
        ) / hessian_scale
        return (
            np.rint(residual / hessian * target_scale) / target_scale,
            weight * hessian,
        )

    return compute_residuals


def signed_labels(
    label: np.ndarray, weight: np.ndarray, margins: np.ndarray, margin_no: int
):
    """Return the targets for the first tree of MLlib's GBT classifier: labels mapped to -1 or 1."""
    return 2.0 * label - 1, weight


def gradient_residuals(
    label: np.ndarray, weight: np.ndarray, margins: np.ndarray, margin_no: int
):
    """Return the targets for later MLlib GBT trees: the negative log-loss gradient, with margins as half log-odds."""
    negative_gradient = 2 * (2.0 * label - 1 - np.tanh(margins[0]))
    return np.rint(negative_gradient * _GRADIENT_STEPS) / _GRADIENT_STEPS, weight
