"""Train gradient-boosted trees with MLlib's algorithm on weighted cells (aggregated rows) instead of raw rows."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc, lit

from purser.functions.histograms import gradient_residuals, signed_labels
from purser.operators.binned_cells import MAX_BINS, BinnedCells, BinnedFit
from purser.operators.features import count_cells, labelled
from purser.operators.model import Node, TreeModel
from purser.operators.preprocessing import Preprocessor
from purser.operators.splitting import SEED
from purser.schemas import PASSENGER_ROLES, Roles
from purser.sources.scratch import (
    checkpoint,
    materialize,
    scratch_folder,
    scratch_scope,
)

# Leaf values are multiples of 1/4096, so margins sum exactly in any order and on any engine.
LEAF_STEPS = 4096
# MLlib stores every vector slot of every cell, plus per-slot statistics for every node it splits.
MAX_SLOTS = 1_000_000
# Up to this many cells, MLlib computes split thresholds without sampling and job startup dominates its runtime.
_MAX_VECTOR_CELLS = MAX_BINS**2
_MIN_CELLS_PER_TASK = 20_000
# Approximate cache overhead per cell on top of its slots, in values. Each task reads its partition several times.
_OVERHEAD_VALUES_PER_ROW = 40
_MAX_VALUES_PER_TASK = 12_000_000
_SAVED_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


@dataclass(frozen=True)
class TreeSettings:
    """Classifier hyperparameters. The defaults match the production model."""

    n_estimators: int = 25
    max_depth: int = 5
    learning_rate: float = 0.3


def build_gbt_classifier(settings: TreeSettings) -> GBTClassifier:
    return GBTClassifier(
        maxIter=settings.n_estimators,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        maxBins=MAX_BINS,
        seed=SEED,
    )


def validate_vector_size(preprocessor: Preprocessor) -> None:
    """Raise if the feature vector is too large for MLlib, reporting the highest-cardinality input."""
    if preprocessor.n_slots > MAX_SLOTS:
        feature, cardinality = (
            preprocessor.vocabulary.groupBy("feature")
            .count()
            .orderBy(desc("count"))
            .first()
        )
        raise ValueError(
            f"Input {feature} has {cardinality} categories; all inputs together may have {MAX_SLOTS}. Target-encode it instead"
        )


def should_use_binned_cells(n_cells: int) -> bool:
    """Return whether there are enough cells to train on ``BinnedCells`` instead of one-hot vectors."""
    return n_cells > _MAX_VECTOR_CELLS


def round_leaf_value(value: float) -> float:
    return round(value * LEAF_STEPS) / LEAF_STEPS


def compute_fit_partitions(cells: DataFrame, roles: Roles, n_slots: int) -> int:
    """Return the number of partitions to train on.

    Each level of each tree is a Spark job, so the overhead of an extra task is incurred about a hundred times.
    When the data exceeds one wave of tasks, the count grows in multiples of the core count to bound partition size.
    """
    n_cells = cells.count()
    if not n_cells:
        raise ValueError(f"There are no rows with {roles.label} 0 or 1 to learn from")
    n_cores = cells.sparkSession.sparkContext.defaultParallelism
    min_partitions = math.ceil(
        n_cells * (n_slots + _OVERHEAD_VALUES_PER_ROW) / _MAX_VALUES_PER_TASK
    )
    if min_partitions > n_cores:
        return n_cores * math.ceil(min_partitions / n_cores)
    return max(min_partitions, min(n_cores, n_cells // _MIN_CELLS_PER_TASK))


class TrainingSet:
    """Labelled cells (see ``count_cells``) and the preprocessor fitted on them, reusable across fits."""

    def __init__(self, cells: DataFrame, roles: Roles = PASSENGER_ROLES):
        self.roles = roles
        self._cells = cells
        self._binned = None
        self.preprocessor = Preprocessor.fit(cells, roles, "weight")
        validate_vector_size(self.preprocessor)
        if should_use_binned_cells(n_cells := cells.count()):
            train_df = cells.withColumns({"_learns": lit(True), "_margin": lit(0.0)})
            self._binned = BinnedCells(
                train_df, n_cells, self.preprocessor, ["_margin"]
            )
        else:
            self.vectors = self._stored_vectors()

    @cached_property
    def vectors(self) -> DataFrame:
        """The cells as MLlib feature vectors. Large training sets are encoded lazily, on first access."""
        return self._stored_vectors()

    def fit(self, settings: TreeSettings = TreeSettings()) -> TreeModel:
        if self._binned is None:
            return self.export(self.boost(settings))
        # As in MLlib, the first tree is fitted to the labels at full weight, and the margin is half the log-odds.
        booster = BinnedFit(self._binned)
        trees = booster.add_round(signed_labels, settings.max_depth, float)
        for _ in range(1, settings.n_estimators):
            trees += booster.add_round(
                gradient_residuals,
                settings.max_depth,
                lambda mean: settings.learning_rate * mean,
            )
        booster.release()
        decoded_trees = self._binned.describe(
            trees, lambda value: round_leaf_value(2 * value)
        )
        return TreeModel(dict(enumerate(decoded_trees, 1)), self.preprocessor.fills)

    def boost(self, settings: TreeSettings) -> GBTClassificationModel:
        """Fit the MLlib model, whose trees split on feature vector indices."""
        return (
            build_gbt_classifier(settings)
            .setLabelCol(self.roles.label)
            .setWeightCol("weight")
            .fit(self.vectors)
        )

    def export(self, gbt_model: GBTClassificationModel) -> TreeModel:
        """Convert an MLlib model to a ``TreeModel`` over feature columns by saving it and reading its node data."""
        spark = self.vectors.sparkSession
        with scratch_scope():
            model_path = f"{scratch_folder(spark)}/model"
            gbt_model.save(model_path)
            node_rows = (
                spark.read.schema(_SAVED_NODES_SCHEMA)
                .parquet(f"{model_path}/data")
                .collect()
            )
        slots = self.preprocessor.describe(
            {node.split.featureIndex for _, node in node_rows}
        )
        trees = {}
        for tree_id, weight in enumerate(gbt_model.treeWeights):
            nodes = {
                node.id: node
                for node_tree_id, node in node_rows
                if node_tree_id == tree_id
            }
            # MLlib's margin is half the log-odds.
            trees[tree_id + 1] = read_tree(nodes, slots, 2 * weight, nodes[0])
        return TreeModel(trees, self.preprocessor.fills)

    def _stored_vectors(self) -> DataFrame:
        n_partitions = compute_fit_partitions(
            self._cells, self.roles, self.preprocessor.n_slots
        )
        return checkpoint(
            self.preprocessor.vectors(
                self._cells, [self.roles.label, "weight"]
            ).repartition(n_partitions)
        )


def read_tree(
    nodes: Mapping[int, Row],
    slots: Mapping[int, Row],
    scale: float,
    saved_node: Row,
    node_no: int = 1,
) -> dict[int, Node]:
    """Recursively convert the subtree rooted at a saved MLlib node.

    MLlib sends the listed category, or values up to and including the threshold, to the left child.
    """
    if saved_node.leftChild < 0:
        return {
            node_no: Node(leaf_value=round_leaf_value(scale * saved_node.prediction))
        }
    slot, (value,) = (
        slots[saved_node.split.featureIndex],
        saved_node.split.leftCategoriesOrThreshold,
    )
    false_child = saved_node.leftChild
    true_child = saved_node.rightChild
    if slot.category is None:
        node = Node(slot.feature, threshold=math.nextafter(value, math.inf))
    else:
        node = Node(slot.feature, slot.category)
        false_child, true_child = (
            (true_child, false_child) if value == 1 else (false_child, true_child)
        )
    tree = {node_no: node}
    for child_no, child_id in enumerate([false_child, true_child], 2 * node_no):
        tree |= read_tree(nodes, slots, scale, nodes[child_id], child_no)
    return tree


def fit_classifier(
    features: DataFrame,
    roles: Roles = PASSENGER_ROLES,
    settings: TreeSettings = TreeSettings(),
) -> TreeModel:
    """Fit the preprocessor and the trees on all labelled rows."""
    return TrainingSet(
        materialize(count_cells(labelled(features, roles), roles)), roles
    ).fit(settings)
