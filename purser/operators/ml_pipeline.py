"""MLlib estimators for preprocessing and classification that produce a ``PipelineModel`` of built-in stages.

The fitted model can be loaded with ``PipelineModel.load`` in any Spark application, in any supported language,
without this package installed. It runs batch and streaming inference inside the JVM.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasOutputCol, HasWeightCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from purser.functions.values import MISSING_CATEGORY
from purser.operators.boosting import (
    TreeSettings,
    build_gbt_classifier,
    validate_vector_size,
    compute_fit_partitions,
)
from purser.operators.features import count_cells, labelled
from purser.operators.model import Node, TreeModel
from purser.operators.preprocessing import MAX_INPUT_VALUE, Preprocessor
from purser.schemas import Roles
from purser.sources.scratch import checkpoint, materialize, scratch_scope


class _HasInputRoles(Params):
    categoricalCols = Param(
        Params._dummy(),
        "categoricalCols",
        "inputs to one-hot encode",
        TypeConverters.toListString,
    )
    numericCols = Param(
        Params._dummy(),
        "numericCols",
        "inputs filled by their mode",
        TypeConverters.toListString,
    )
    binaryCols = Param(
        Params._dummy(),
        "binaryCols",
        "0/1 inputs, filled by 0",
        TypeConverters.toListString,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(categoricalCols=[], numericCols=[], binaryCols=[])

    def _input_roles(self) -> dict[str, list[str]]:
        return {
            name: self.getOrDefault(name)
            for name in ("categoricalCols", "numericCols", "binaryCols")
        }

    def setRoles(self, roles: Roles):
        """Set the input column params from ``roles``, and ``labelCol`` if the estimator has that param."""
        label_param = {"labelCol": roles.label} if self.hasParam("labelCol") else {}
        return self._set(
            categoricalCols=roles.categorical,
            numericCols=roles.numeric,
            binaryCols=roles.binary,
            **label_param,
        )


class FeatureEncoder(
    Estimator,
    _HasInputRoles,
    HasWeightCol,
    HasOutputCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Fits imputation values and categories in one pass, and builds the feature vector defined by ``Preprocessor``.

    MLlib's imputer and indexer do not support weights, fail on all-null columns and each need a separate pass.
    """

    def __init__(self, **params):
        super().__init__()
        self._setDefault(outputCol="features")
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        roles = Roles("", "", *map(tuple, self._input_roles().values()))
        with scratch_scope():
            preprocessor = Preprocessor.fit(
                dataset, roles, self.getWeightCol() if self.isSet("weightCol") else None
            )
            validate_vector_size(preprocessor)
            fill_values, labels = preprocessor.fills, {}
            for feature, category, _, _ in sorted(
                preprocessor.vocabulary.collect(), key=lambda row: row.slot
            ):
                # OneHotEncoder uses categories as attribute names and rejects empty names, so add a prefix.
                labels.setdefault(feature, []).append(f"={category}")
        impute_exprs = {name: f"'=' || {_categorical_sql(name)}" for name in labels}
        for name in roles.numeric + roles.binary:
            impute_exprs[name] = (
                f"least(greatest({_numeric_sql(name, fill_values)}, {-MAX_INPUT_VALUE}D), {MAX_INPUT_VALUE}D)"
            )
        imputed_cols, index_cols, onehot_cols = (
            [f"_{name}_{step}" for name in impute_exprs]
            for step in ("filled", "index", "block")
        )
        select_list = ", ".join(
            f"{expr} AS {_quote_identifier(name)}"
            for name, expr in zip(imputed_cols, impute_exprs.values())
        )
        stages = [SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")]
        n_categorical = len(labels)
        for categories, imputed_col, index_col in zip(
            labels.values(), imputed_cols, index_cols
        ):
            stages.append(
                StringIndexerModel.from_labels(
                    categories, imputed_col, index_col, "keep"
                )
            )
        if labels:
            # Unseen categories get the last index, which the encoder drops. It reads category sizes from the schema.
            encoder = OneHotEncoder(
                inputCols=index_cols[:n_categorical],
                outputCols=onehot_cols[:n_categorical],
            )
            stages.append(encoder.fit(PipelineModel(stages).transform(dataset)))
        feature_cols = onehot_cols[:n_categorical] + imputed_cols[n_categorical:]
        return PipelineModel(
            [
                *stages,
                VectorAssembler(inputCols=feature_cols, outputCol=self.getOutputCol()),
            ]
        )


class TabularClassifier(Estimator, _HasInputRoles, HasLabelCol):
    """Fits a ``FeatureEncoder`` and any MLlib classifier that supports weights on the rows labelled 0 or 1.

    Identical rows are first aggregated into weighted cells. The default classifier is the production model's
    gradient-boosted trees. Its params can be set through a param map, so ``CrossValidator`` can tune them.
    """

    def __init__(self, classifier: Estimator | None = None, **params):
        super().__init__()
        self.classifier = classifier or build_gbt_classifier(TreeSettings())
        self._set(**params)

    def copy(self, extra: Mapping[Param, object] | None = None) -> "TabularClassifier":
        copied = super().copy(extra)
        copied.classifier = self.classifier.copy(extra)
        return copied

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        roles = Roles("", self.getLabelCol(), *map(tuple, self._input_roles().values()))
        with scratch_scope():
            cells_df = materialize(count_cells(labelled(dataset, roles), roles))
            encoder = FeatureEncoder(weightCol="weight", **self._input_roles()).fit(
                cells_df
            )
            train_df = encoder.transform(cells_df).select(
                roles.label, "weight", "features"
            )
            vector_size = train_df.schema["features"].metadata["ml_attr"]["num_attrs"]
            train_df = checkpoint(
                train_df.repartition(
                    compute_fit_partitions(cells_df, roles, vector_size)
                )
            )
        classifier = (
            self.classifier.copy().setLabelCol(roles.label).setWeightCol("weight")
        )
        return PipelineModel([*encoder.stages, classifier.fit(train_df)])


def trees_as_pipeline(model: TreeModel) -> PipelineModel:
    """Convert a tree model to a single SQL stage that adds its exact ``margin`` and ``prediction``."""

    def build_subtree_sql(tree: Mapping[int, Node], node_no: int) -> str:
        node = tree[node_no]
        if node.feature is None:
            return _double_literal(node.leaf_value)
        if node.category is None:
            condition = f"{_numeric_sql(node.feature, model.fills)} >= {_double_literal(node.threshold)}"
        else:
            # Hex-encode the category so it cannot terminate the literal or trigger variable substitution.
            condition = f"{_categorical_sql(node.feature)} = string(X'{node.category.encode().hex()}')"
        return f"if({condition}, {build_subtree_sql(tree, 2 * node_no + 1)}, {build_subtree_sql(tree, 2 * node_no)})"

    # Summing the trees with '+' would make codegen emit a single method too large for the JVM to compile.
    trees_sql = ", ".join(build_subtree_sql(tree, 1) for tree in model.trees.values())
    margin_sql = f"SELECT *, aggregate(array({trees_sql}), 0D, (_sum, _leaf) -> _sum + _leaf) AS margin FROM __THIS__"
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, double(margin > 0) AS prediction FROM ({margin_sql})"
            )
        ]
    )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _double_literal(value: float) -> str:
    return f"double('{value!r}')"


def _categorical_sql(name: str) -> str:
    return f"coalesce(string({_quote_identifier(name)}), '{MISSING_CATEGORY}')"


def _numeric_sql(name: str, fill_values: Mapping[str, float]) -> str:
    return f"coalesce(nanvl(try_cast({_quote_identifier(name)} AS double), NULL), {_double_literal(fill_values.get(name, 0.0))})"


@dataclass(frozen=True)
class SparkPipeline:
    """Model registry wrapper for a fitted MLlib pipeline, which must output its class in the ``prediction`` column."""

    flavor: ClassVar[str] = "spark_pipeline"
    pipeline: PipelineModel

    def save(self, spark: SparkSession, path: str) -> None:
        self.pipeline.write().session(spark).save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SparkPipeline":
        return cls(PipelineModel.read().session(spark).load(path))

    def score(self, features_df: DataFrame, roles: Roles, output: str) -> DataFrame:
        return self._answer(features_df, roles, output, lambda _: col("prediction"))

    def rank(self, features_df: DataFrame, roles: Roles, output: str) -> DataFrame:
        def select_ranking_score(added_cols: set[str]) -> Column:
            positive_scores = [
                vector_to_array(col(name))[1]
                for name in ("probability", "rawPrediction")
                if name in added_cols
            ]
            return (
                positive_scores[0]
                if positive_scores
                else col("margin" if "margin" in added_cols else "prediction")
            )

        return self._answer(features_df, roles, output, select_ranking_score)

    def _answer(
        self,
        features_df: DataFrame,
        roles: Roles,
        output: str,
        select_output: Callable[[set[str]], Column],
    ) -> DataFrame:
        input_df = features_df.withColumn("_row", struct(*features_df.columns)).drop(
            roles.key, roles.label, "prediction"
        )
        transformed_df = self.pipeline.transform(input_df)
        scored_df = transformed_df.select(
            "_row.*",
            select_output(set(transformed_df.columns) - set(input_df.columns)).alias(
                "_answer"
            ),
        )
        return scored_df.withColumn(output, col("_answer")).drop("_answer")
