"""Histogram-based gradient boosting for large numbers of cells, which are binned once and reused for all trees.

MLlib scans every slot of the one-hot vector for each cell and tree level, although a cell has only one value per
feature. Here each cell stores one bin per feature, and each level is one Spark job that sums residuals by node and
bin. Splits are chosen from these histograms as in MLlib: same candidate thresholds, minimum weighted variance.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import batched, pairwise

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, struct, when

from purser.functions import histograms
from purser.functions.histograms import BinnedTree, ResidualFunction
from purser.operators.model import Node
from purser.operators.ordered import over_earlier_stored_rows, sum_aggregate
from purser.operators.preprocessing import Preprocessor
from purser.session import get_available_cores
from purser.sources.scratch import materialize, shared_folder

MAX_BINS = 256
# Numeric features get one bin per distinct value up to this limit, and this many equal-weight bins above it.
_MAX_VALUE_BINS = 4096
_MIN_CELLS_PER_TASK = 200_000
_MAX_CELLS_PER_TASK = 1_000_000
# Limits both the bins that one job aggregates across all nodes and the bins the driver receives from all tasks.
_MAX_BINS_PER_JOB = 2_000_000
_ROUNDS_PER_CHECKPOINT = 10


class BinnedCells:
    """Weighted cells persisted on the executors with one bin per feature. A category's bin is its one-hot slot.

    Only cells where ``_learns`` is true are used for training. ``margins`` names the initial margin columns.
    """

    def __init__(
        self,
        cells: DataFrame,
        n_cells: int,
        preprocessor: Preprocessor,
        margins: Sequence[str],
    ):
        spark = cells.sparkSession
        roles = preprocessor.roles
        numeric_cols = roles.numeric + roles.binary
        self._preprocessor = preprocessor
        self.n_margins = len(margins)
        indexed = preprocessor.trainable(cells)
        edges = _compute_bin_edges(indexed.filter("_learns"), numeric_cols)
        self._categories = np.repeat(
            np.arange(len(roles.categorical)), preprocessor.n_categories
        )
        self._edges, self.n_bins = {}, len(self._categories)
        for feature_idx, name in enumerate(numeric_cols, len(roles.categorical)):
            self._edges[feature_idx] = self.n_bins, edges[name]
            self.n_bins += len(edges[name]) + 1

        # Unseen categories get an out-of-range bin, so they never satisfy a split condition.
        slots = [
            coalesce(col(f"{name}_slot"), lit(self.n_bins))
            for name in roles.categorical
        ]
        rows = indexed.select(
            struct(*slots, *numeric_cols).alias("inputs"),
            struct(*margins).alias("margins"),
            col(roles.label).cast("int").alias("label"),
            col("weight").cast("double").alias("weight"),
            col("_learns").alias("learns"),
        )
        # Launching a task costs as much as aggregating many cells, and every level of every tree launches all
        # tasks, so concurrent fits divide the available cores among themselves.
        n_cores = get_available_cores(spark)
        n_waves = math.ceil(n_cells / _MAX_CELLS_PER_TASK / n_cores)
        n_tasks = min(n_waves * n_cores, math.ceil(n_cells / _MIN_CELLS_PER_TASK))
        packed = rows.repartition(n_tasks).mapInArrow(
            histograms.make_block_packer(self._edges, self.n_bins), "block binary"
        )
        shared_folder(spark)
        self.blocks: RDD = packed.rdd.map(histograms.unpacked).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self.blocks.checkpoint()
        self.blocks.count()

    def tests(self, weights: np.ndarray) -> np.ndarray:
        """Return candidate splits as (feature index, first bin, last bin) rows, given the root's weight per bin."""
        slots = np.arange(len(self._categories))
        candidates = [np.column_stack([self._categories, slots, slots])]
        for feature_idx, (first_bin, edges) in self._edges.items():
            last_bin = first_bin + len(edges)
            candidates += [
                [(feature_idx, first_bin + cut, last_bin)]
                for cut in _select_split_candidates(weights[first_bin : last_bin + 1])
            ]
        return np.concatenate(candidates)

    def totals(self, histogram: np.ndarray) -> np.ndarray:
        """Return a node's total weight and weighted target. Any feature's bins sum to these, so use the first."""
        n_first_feature_bins = (
            np.count_nonzero(self._categories == 0) or len(self._edges[0][1]) + 1
        )
        return histogram[:, :n_first_feature_bins].sum(axis=1)

    def describe(
        self, trees: Sequence[BinnedTree], leaf_value: Callable[[float], float] = float
    ) -> list[dict[int, Node]]:
        """Convert binned trees to nodes that reference feature columns."""
        splits = [
            node for tree in trees for node in tree.values() if isinstance(node, tuple)
        ]
        slots = self._preprocessor.describe(
            {
                first_bin
                for feature_idx, first_bin, _ in splits
                if feature_idx not in self._edges
            }
        )

        def convert_node(node: tuple[int, int, int] | float) -> Node:
            if not isinstance(node, tuple):
                return Node(leaf_value=leaf_value(node))
            feature_idx, first_bin, _ = node
            feature = self._preprocessor.roles.inputs[feature_idx]
            if feature_idx not in self._edges:
                return Node(feature, slots[first_bin].category)
            bin_offset, edges = self._edges[feature_idx]
            return Node(
                feature,
                threshold=math.nextafter(edges[first_bin - bin_offset - 1], math.inf),
            )

        return [
            {node_id: convert_node(node) for node_id, node in tree.items()}
            for tree in trees
        ]


class BinnedFit:
    """The state of one boosting fit. Each fit has its own margins, so multiple fits can share the binned cells."""

    def __init__(self, cells: BinnedCells):
        self.cells = cells
        self._state = cells.blocks
        self._n_rounds = 0
        self._outdated: list[RDD] = []

    def add_round(
        self,
        residual_func: ResidualFunction,
        max_depth: int,
        step_func: Callable[[float], float],
    ) -> list[BinnedTree]:
        """Fit one tree per margin in shared jobs, then update the margins by ``step_func`` of each leaf's mean target."""
        trees: list[BinnedTree] = [{1: 0.0} for _ in range(self.cells.n_margins)]
        candidates = {}
        level = {(margin_idx, 1): None for margin_idx in range(len(trees))}
        while level:
            next_level = {}
            for margin_idx, node_id, histogram in self._level_sums(
                trees, level, residual_func
            ):
                tree = trees[margin_idx]
                totals = self.cells.totals(histogram)
                if node_id == 1:
                    candidates[margin_idx], tree[1] = self.cells.tests(
                        histogram[0]
                    ), step_func(totals[1].item() / totals[0].item())
                if not (
                    max_depth
                    and (
                        split := _find_best_split(
                            candidates[margin_idx], histogram, totals
                        )
                    )
                ):
                    continue
                tree[node_id], means, smaller_child = split
                tree |= dict(enumerate(map(step_func, means), 2 * node_id))
                if node_id.bit_length() == max_depth:
                    continue
                if len(next_level) * self.cells.n_bins < _MAX_BINS_PER_JOB:
                    next_level[margin_idx, 2 * node_id + smaller_child] = histogram
                else:
                    next_level |= {
                        (margin_idx, 2 * node_id + child): None for child in (0, 1)
                    }
            level = next_level
        self._move(trees)
        return trees

    def losses(self) -> tuple[float, float | None]:
        """Return the mean log loss of the training and held-out cells. Assumes a single margin in log-odds."""
        loss_totals = self._state.map(histograms.loss_sums).reduce(np.add).tolist()
        return tuple(loss / weight if weight else None for loss, weight in loss_totals)

    def release(self) -> None:
        """Unpersist the margins. Further rounds can still run and will recompute them."""
        self._drop([*self._outdated, self._state])

    def _level_sums(
        self,
        trees: Sequence[BinnedTree],
        level: Mapping[tuple[int, int], np.ndarray | None],
        residual_func: ResidualFunction,
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield each node's histogram. If its parent's histogram is given, also derive the sibling's by subtraction."""
        for nodes in batched(level, max(_MAX_BINS_PER_JOB // self.cells.n_bins, 1)):
            for (margin_idx, node_id), histogram in zip(
                nodes, self._sums(trees, nodes, residual_func)
            ):
                yield margin_idx, node_id, histogram
                if (parent_histogram := level[margin_idx, node_id]) is not None:
                    yield margin_idx, node_id ^ 1, parent_histogram - histogram

    def _sums(
        self,
        trees: Sequence[BinnedTree],
        nodes: Sequence[tuple[int, int]],
        residual_func: ResidualFunction,
    ) -> np.ndarray:
        partial_sums = self._state.mapPartitions(
            histograms.make_histogram_builder(
                trees, nodes, residual_func, self.cells.n_bins
            )
        )
        n_driver_bins = self._state.getNumPartitions() * len(nodes) * self.cells.n_bins
        node_histograms = (
            partial_sums.reduce(np.add)
            if n_driver_bins <= _MAX_BINS_PER_JOB
            else partial_sums.treeReduce(np.add, 3)
        )
        self._drop(self._outdated)
        return node_histograms

    def _move(self, trees: Sequence[BinnedTree]) -> None:
        # Keep the old margins cached until the next job has materialized the new ones.
        self._outdated, self._n_rounds = [self._state], self._n_rounds + 1
        self._state = self._state.map(histograms.make_margin_updater(trees)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        if self._n_rounds % _ROUNDS_PER_CHECKPOINT == 0:
            self._state.checkpoint()

    def _drop(self, states: Sequence[RDD]) -> None:
        for state in states:
            if state is not self.cells.blocks:
                state.unpersist()
        self._outdated = []


def _compute_bin_edges(
    cells: DataFrame, numeric_cols: Sequence[str]
) -> dict[str, np.ndarray]:
    """Return each numeric feature's bin edges: the midpoints between one bin's maximum and the next bin's minimum."""
    if not numeric_cols:
        return {}
    values = cells.unpivot("weight", list(numeric_cols), "_input", "_value")
    counts = materialize(
        values.groupBy("_input", "_value").agg(F.sum("weight").alias("weight"))
    )
    feature_stats = (
        counts.groupBy("_input")
        .agg(count("*").alias("n_values"), F.sum("weight").alias("total"))
        .collect()
    )
    bin_key = col("_value")
    if high_cardinality := [
        row for row in feature_stats if row.n_values > _MAX_VALUE_BINS
    ]:
        counts = over_earlier_stored_rows(
            counts, ["_input"], ["_value"], _before=sum_aggregate(col("weight"))
        )
        quantile = coalesce("_before", lit(0)) / high_cardinality[0].total
        is_high_cardinality = col("_input").isin(
            [row["_input"] for row in high_cardinality]
        )
        bin_key = when(
            is_high_cardinality, floor(quantile * _MAX_VALUE_BINS)
        ).otherwise(bin_key)
    bins = sorted(
        counts.groupBy("_input", bin_key.alias("_part"))
        .agg(F.min("_value"), F.max("_value"))
        .collect()
    )
    bin_ranges = {
        name: [
            (bin_min, bin_max)
            for feature, _, bin_min, bin_max in bins
            if feature == name
        ]
        for name in numeric_cols
    }
    return {
        name: np.array([(low + high) / 2 for (_, low), (high, _) in pairwise(ranges)])
        for name, ranges in bin_ranges.items()
    }


def _select_split_candidates(weights: np.ndarray) -> list[int]:
    """Return the bins that may start a split's right side: all but the first, or those nearest ``MAX_BINS`` quantiles."""
    if len(weights) <= MAX_BINS:
        return list(range(1, len(weights)))
    cumulative_weights = np.cumsum(weights).tolist()
    cuts = []
    target = stride = cumulative_weights[-1] / MAX_BINS
    for cut, (before, after) in enumerate(pairwise(cumulative_weights), 1):
        if abs(before - target) < abs(after - target):
            cuts.append(cut)
            target += stride
    return cuts


def _find_best_split(
    candidates: np.ndarray, histogram: np.ndarray, totals: np.ndarray
) -> tuple[tuple, list[float], int] | None:
    """Find the split with the largest variance reduction, breaking ties by order, or None if none reduces variance.

    Return the split, the mean targets of its left (condition false) and right (condition true) children, and the
    index of the child with less weight.
    """
    prefix_sums = np.pad(histogram.cumsum(axis=1), [(0, 0), (1, 0)])
    right_sums = prefix_sums[:, candidates[:, 2] + 1] - prefix_sums[:, candidates[:, 1]]
    weights, targets = np.stack([totals[:, None] - right_sums, right_sums], axis=1)
    means = np.divide(targets, weights, out=np.zeros_like(targets), where=weights > 0)
    gains = weights[0] * weights[1] * (means[0] - means[1]) ** 2
    if not len(gains) or gains.max() <= 0:
        return None
    best = gains.argmax()
    return (
        tuple(candidates[best].tolist()),
        means[:, best].tolist(),
        int(weights[:, best].argmin()),
    )
