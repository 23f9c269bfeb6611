"""The fitted model: imputation values and boosted trees that split directly on feature columns.

Splits reference categories rather than vector indices, so the model includes its own
preprocessing and a single table row holds everything needed for scoring.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, struct

from purser.functions.values import to_category, to_double
from purser.functions.vectorized import (
    Forest,
    predict_selected_forest_margin,
    predict_margins,
)
from purser.schemas import TREE_NODES_TYPE, PASSENGER_ROLES, Roles
from purser.sources.datasets import create_small_df


class Node(NamedTuple):
    """A decision tree node. Leaves have only a ``leaf_value``, in log-odds.

    Internal node n routes a row to node 2n+1 if its ``feature`` equals ``category`` or is at least
    ``threshold``, and otherwise to node 2n. Node 1 is the root.
    """

    feature: str | None = None
    category: str | None = None
    threshold: float | None = None
    leaf_value: float | None = None


@dataclass(frozen=True)
class TreeModel:
    """A boosted tree ensemble and its imputation values.

    ``trees`` maps tree numbers, in ascending order, to nodes keyed by node number. Numeric features
    without an entry in ``fills`` are imputed with 0.
    """

    trees: Mapping[int, Mapping[int, Node]]
    fills: Mapping[str, float]

    @classmethod
    def from_artifact(
        cls, artifact: Row, roles: Roles = PASSENGER_ROLES
    ) -> "TreeModel":
        trees = defaultdict(dict)
        for node in artifact["nodes"]:
            trees[node.tree_no][node.node_no] = Node(
                node.feature, node.category, node.threshold, node.leaf_value
            )
        return cls(
            dict(sorted(trees.items())),
            {name: artifact[roles.fill_column(name)] for name in roles.numeric},
        )

    def to_artifact(
        self, spark: SparkSession, run_id: str, roles: Roles = PASSENGER_ROLES
    ) -> DataFrame:
        """Serialize the model to a single row of the artifact table."""
        fill_values = {
            roles.fill_column(name): self.fills[name] for name in roles.numeric
        }
        nodes = [
            {"tree_no": tree_no, "node_no": node_no, **node._asdict()}
            for tree_no, tree in self.trees.items()
            for node_no, node in sorted(tree.items())
        ]
        schema = ", ".join(
            [
                "run_id string",
                *[f"{column} double" for column in fill_values],
                f"nodes {TREE_NODES_TYPE}",
            ]
        )
        return create_small_df(
            spark, [{"run_id": run_id, **fill_values, "nodes": nodes}], schema
        )

    def to_plain(self) -> dict:
        """Convert the model to JSON-serializable lists and dicts."""
        trees = [
            [tree_no, [[node_no, *node] for node_no, node in tree.items()]]
            for tree_no, tree in self.trees.items()
        ]
        return {"fills": dict(self.fills), "trees": trees}

    @classmethod
    def from_plain(cls, model_dict: Mapping) -> "TreeModel":
        trees = {
            tree_no: {node_no: Node(*node) for node_no, *node in nodes}
            for tree_no, nodes in model_dict["trees"]
        }
        return cls(trees, model_dict["fills"])

    def first_trees(self, n_trees: int) -> "TreeModel":
        """Return the model truncated to its first ``n_trees`` trees."""
        return TreeModel(dict(list(self.trees.items())[:n_trees]), self.fills)

    @cached_property
    def categories(self) -> dict[str, list[str]]:
        """The sorted split categories of each categorical feature used in a split."""
        return self._asked(lambda node: node.category)

    @cached_property
    def thresholds(self) -> dict[str, list[float]]:
        """The sorted split thresholds of each numeric feature used in a split."""
        return self._asked(lambda node: node.threshold)

    @property
    def inputs(self) -> list[str]:
        """The feature columns used in at least one split."""
        return [*self.categories, *self.thresholds]

    @property
    def forest(self) -> Forest:
        """The model as plain tuples and dicts, the format sent to Python workers."""
        return [
            {node_no: tuple(node) for node_no, node in tree.items()}
            for tree in self.trees.values()
        ], dict(self.fills)

    def predict(self) -> Column:
        """Predict the class, 0.0 or 1.0, from the raw feature columns."""
        return margin_to_class(margins([self])[0])

    def _asked(self, get_split_value: Callable[[Node], object]) -> dict[str, list]:
        split_values = defaultdict(set)
        for tree in self.trees.values():
            for node in tree.values():
                if get_split_value(node) is not None:
                    split_values[node.feature].add(get_split_value(node))
        return {feature: sorted(values) for feature, values in split_values.items()}


def margins(models: Sequence[TreeModel], running: bool = False) -> Column:
    """Return an array of each model's margin or, with ``running``, its cumulative margin after each tree."""
    return predict_margins(
        [model.forest for model in models], split_features_struct(models), running
    )


def margin_at_position(models: Sequence[TreeModel], position: Column) -> Column:
    """Return the margin of the model selected by each row's zero-based ``position``."""
    return predict_selected_forest_margin(
        [model.forest for model in models], position, split_features_struct(models)
    )


def split_features_struct(models: Sequence[TreeModel]) -> Column:
    """Build a struct of the feature columns the models split on, cast to categories or doubles."""
    inputs = {
        name: to_category(col(name)) for model in models for name in model.categories
    }
    inputs |= {
        name: to_double(col(name)) for model in models for name in model.thresholds
    }
    return struct(
        *[column.alias(feature) for feature, column in inputs.items()]
        or [lit(0).alias("unused")]
    )


def margin_to_class(margin: Column) -> Column:
    return (margin > 0).cast("double")
