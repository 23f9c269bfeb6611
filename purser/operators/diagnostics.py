"""Model diagnostics: segment metrics, calibration, feature importance and version comparisons."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from purser.functions.scores import class_counts, confusion_counts, log_loss
from purser.functions.shapley import (
    base_margin,
    compute_node_covers,
    compute_shap_values,
)
from purser.functions.values import is_class
from purser.operators.features import count_cells, labelled
from purser.operators.metrics import add_weighted_scores
from purser.operators.model import (
    TreeModel,
    margin_to_class,
    margins,
    split_features_struct,
)
from purser.operators.preprocessing import (
    unpivot_categories,
    count_values,
    impute_constant,
    impute_numbers,
)
from purser.operators.ranking import compare_auc, roc_auc
from purser.operators.scoring import (
    map_model_batches,
    attach_model_columns,
    score,
    score_stored_models,
    join_artifacts,
)
from purser.operators.skew import skew_aware_join
from purser.operators.splitting import SEED
from purser.schemas import PASSENGER_ROLES, Roles
from purser.sources.datasets import create_small_df
from purser.sources.scratch import materialize

_BASELINE_FEATURE = ""


def segment_metrics(
    model: TreeModel, features: DataFrame, roles: Roles = PASSENGER_ROLES
) -> DataFrame:
    """Compute weighted scores for each category of each categorical input, plus an overall 'all' segment."""
    scored = score(model, labelled(features, roles), roles).withColumn(
        "all", lit("all")
    )
    # The unlabelled placeholder affects no counts, but keeps the 'all' segment in the report when the input is empty.
    overall_segment = {"feature": "all", "category": "all"}
    placeholder = create_small_df(
        features.sparkSession, [overall_segment], "feature string, category string"
    )
    counts = (
        unpivot_categories(
            scored, [*roles.categorical, "all"], keep=[roles.label, "predictions"]
        )
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("feature", "category")
        .agg(*confusion_counts(col(roles.label), col("predictions")))
    )
    n_true, n_predicted, _ = class_counts(1)
    return (
        add_weighted_scores(counts)
        .fillna(0.0)
        .select(
            "feature",
            "category",
            "n_rows",
            n_true.alias("n_survived"),
            n_predicted.alias("n_predicted"),
            "precision_score",
            "recall_score",
            "f1_score",
        )
    )


def staged_metrics(
    model: TreeModel,
    cells: DataFrame,
    roles: Roles = PASSENGER_ROLES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the number of correct predictions and the mean log loss on labelled cells after each boosting round."""
    label = col(roles.label)
    margin = col("margin")
    weight = col("weight")
    stage_metrics = (
        cells.select(
            *by,
            label,
            weight,
            posexplode(margins([model], running=True)).alias("position", "margin"),
        )
        .groupBy(*by, "position")
        .agg(
            F.sum(weight).alias("n_rows"),
            F.sum(when(margin_to_class(margin) == label, weight)).alias("n_correct"),
            (F.sum(weight * log_loss(label, margin)) / F.sum(weight)).alias("log_loss"),
        )
    )
    tree_positions = [
        {"position": position, "tree_no": tree_no}
        for position, tree_no in enumerate(model.trees)
    ]
    trees = create_small_df(
        cells.sparkSession, tree_positions, "position int, tree_no int"
    )
    return (
        trees.join(stage_metrics, "position", "left")
        .drop("position")
        .fillna(0, ["n_rows", "n_correct"])
    )


def _predict_probabilities(model: TreeModel, cells: DataFrame, label: str) -> DataFrame:
    probability = 1 / (1 + exp(-margins([model])[0]))
    return cells.select(
        col(label).alias("label"), "weight", probability.alias("probability")
    )


def calibration_report(
    model: TreeModel, cells: DataFrame, roles: Roles = PASSENGER_ROLES
) -> DataFrame:
    """Compare predicted probability with the observed positive rate of labelled cells, in ten equal-width bins."""
    return (
        _predict_probabilities(model, cells, roles.label)
        .groupBy(expr("int(greatest(ceil(probability * 10), 1)) AS tenth"))
        .agg(
            expr("sum(weight) AS n_rows"),
            expr("sum(weight * probability) / sum(weight) AS mean_probability"),
            expr("sum(weight * label) / sum(weight) AS positive_rate"),
            expr(
                "sum(weight * pow(probability - label, 2)) / sum(weight) AS brier_score"
            ),
        )
    )


def threshold_sweep(
    model: TreeModel, cells: DataFrame, roles: Roles = PASSENGER_ROLES, step: int = 5
) -> DataFrame:
    """Compute confusion counts and weighted scores per ``threshold_pct``, predicting class 1 above that probability.

    The cells are scored once and aggregated into whole-percent buckets, regardless of the number of thresholds.
    """
    predicted = (col("percent") > col("threshold_pct")).cast("int")
    counts = (
        _predict_probabilities(model, cells, roles.label)
        .groupBy("label", ceil(col("probability") * 100).alias("percent"))
        .agg(F.sum("weight").alias("weight"))
        .withColumn("threshold_pct", explode(lit(list(range(step, 100, step)))))
        .groupBy("threshold_pct")
        .agg(*confusion_counts(col("label"), predicted, col("weight")))
    )
    return add_weighted_scores(counts).drop("n_rows")


def rescore_versions(
    versions: DataFrame,
    artifacts: DataFrame,
    features: DataFrame,
    roles: Roles = PASSENGER_ROLES,
) -> DataFrame:
    """Evaluate each version that has an artifact on the labelled rows; ``is_best`` flags each model's best by F1."""

    def aggregate_counts(scored: DataFrame) -> DataFrame:
        counts = confusion_counts(col(roles.label), col("prediction"), col("weight"))
        return scored.groupBy("run_id").agg(*counts)

    versions = materialize(
        skew_aware_join(versions, artifacts.select("run_id"), ["run_id"], "semi")
    )
    runs = join_artifacts(versions.select("run_id").distinct(), artifacts)
    cells = count_cells(labelled(features, roles), roles)
    counts = score_stored_models(
        cells, runs, [roles.label, "weight"], roles, aggregate_counts
    )
    scores = add_weighted_scores(counts).select(
        "run_id", "n_rows", col("f1_score").alias("rescored_f1")
    )
    rescored = materialize(
        skew_aware_join(versions, scores, ["run_id"]).fillna(
            0, ["n_rows", "rescored_f1"]
        )
    )
    best_versions = rescored.groupBy("model_name").agg(
        expr("max_by(version_no, struct(rescored_f1, version_no)) AS best")
    )
    return (
        skew_aware_join(rescored, best_versions, ["model_name"])
        .withColumn("is_best", expr("version_no = best"))
        .drop("best")
    )


def compare_classes(
    pairs: DataFrame, features: DataFrame, roles: Roles = PASSENGER_ROLES
) -> DataFrame:
    """Cross-tabulate the predicted classes of each pair of ``champion`` and ``candidate`` artifacts."""
    label = col(roles.label)
    metadata_columns = [
        column for column in pairs.columns if column not in ("champion", "candidate")
    ]

    def score_batch(batch: Sequence[Row]) -> DataFrame:
        models = [
            TreeModel.from_artifact(row[column], roles)
            for column in ("champion", "candidate")
            for row in batch
        ]
        scored = features.select(label, margins(models).alias("margins"))
        counts = (
            scored.select(
                label,
                "margins",
                posexplode(F.slice("margins", 1, len(batch))).alias(
                    "position", "margin"
                ),
            )
            .groupBy(
                "position",
                margin_to_class(col("margin")).cast("int").alias("champion_class"),
                margin_to_class(col("margins")[col("position") + len(batch)])
                .cast("int")
                .alias("candidate_class"),
            )
            .agg(
                count("*").alias("n_rows"),
                count_if(is_class(label)).alias("n_labelled"),
                count_if(label == 1).alias("n_survived"),
            )
        )
        return attach_model_columns(counts, pairs, batch, metadata_columns)

    return map_model_batches(pairs, score_batch)


def compare_rankings(
    pairs: DataFrame, features: DataFrame, roles: Roles = PASSENGER_ROLES
) -> DataFrame:
    """Run ``compare_auc`` on the labelled rows for each ``model_name``'s ``champion`` and ``candidate`` artifacts.

    ``would_promote`` is true if the candidate's AUC is at least the champion's, which requires rows of both classes.
    """
    model_columns = ["candidate", "champion"]
    pairs, cells = materialize(pairs), materialize(
        count_cells(labelled(features, roles), roles)
    )

    def score_batch(batch: Sequence[Row]) -> DataFrame:
        models = [
            TreeModel.from_artifact(row[column], roles)
            for column in model_columns
            for row in batch
        ]
        candidate_margins = posexplode(F.slice("margins", 1, len(batch))).alias(
            "position", "candidate"
        )
        scored = cells.select(
            roles.label, "weight", margins(models).alias("margins")
        ).select("*", candidate_margins)
        paired_scores = scored.withColumn(
            "champion", col("margins")[col("position") + len(batch)]
        ).drop("margins")
        return attach_model_columns(paired_scores, pairs, batch, ["model_name"])

    auc_df = compare_auc(
        map_model_batches(pairs, score_batch),
        roles.label,
        *model_columns,
        ["model_name"],
        "weight",
    )
    report = (
        pairs.drop(*model_columns)
        .join(auc_df, "model_name", "left")
        .fillna(0, ["n_positive", "n_negative"])
    )
    return report.withColumn(
        "would_promote", (col("candidate_auc") >= col("champion_auc")).eqNullSafe(True)
    )


def segment_auc(
    model: TreeModel, features: DataFrame, roles: Roles = PASSENGER_ROLES
) -> DataFrame:
    """Compute the model's ``roc_auc`` for each category of each categorical input."""
    cells = count_cells(labelled(features, roles), roles).withColumn(
        "margin", margins([model])[0]
    )
    segments = unpivot_categories(
        cells, roles.categorical, [roles.label, "margin", "weight"]
    )
    return roc_auc(segments, roles.label, "margin", ["feature", "category"], "weight")


def permutation_importance(
    model: TreeModel, features: DataFrame, roles: Roles = PASSENGER_ROLES
) -> DataFrame:
    """For each input, compute accuracy on the labelled rows before and after permuting that input.

    Permutation is simulated by drawing each row's value from the input's marginal distribution, so no rows have
    to move. Values that no tree distinguishes are merged first, which bounds each distribution by the
    model size; each cell's weight is then allocated across the distribution by systematic sampling.
    """
    cells = materialize(
        _merge_equivalent_cells(model, labelled(features, roles), roles.label)
    )
    weight = col("weight")
    is_correct = (model.predict() == col(roles.label)).cast("int")
    accuracy_df = (
        _permute_cells(model, cells)
        .withColumn("correct", is_correct)
        .groupBy("feature")
        .agg(
            F.sum(weight).alias("n_rows"),
            (F.sum(weight * col("correct")) / F.sum(weight)).alias("accuracy"),
        )
    )
    metrics_by_feature = {row.feature: row for row in accuracy_df.collect()}
    baseline = metrics_by_feature.get(_BASELINE_FEATURE, Row(n_rows=0, accuracy=None))
    report = [
        {
            "feature": name,
            "n_rows": baseline.n_rows,
            "base_accuracy": baseline.accuracy,
            "shuffled_accuracy": metrics_by_feature.get(name, baseline).accuracy,
        }
        for name in roles.inputs
    ]
    schema = (
        "feature string, n_rows bigint, base_accuracy double, shuffled_accuracy double"
    )
    return create_small_df(features.sparkSession, report, schema)


def _merge_equivalent_cells(model: TreeModel, df: DataFrame, label: str) -> DataFrame:
    """Aggregate rows into weighted cells, bucketing input values that take the same branch at every split.

    Each cell gets a hash-based ``offset`` between 0 and 1, the starting point of its systematic sample.
    """
    bucket_columns = []
    for name, categories in model.categories.items():
        other_category = f"{categories[-1]}?"
        bucket_columns.append(
            when(col(name).isin(categories), col(name))
            .otherwise(other_category)
            .alias(name)
        )
    for name, thresholds in model.thresholds.items():
        cases = " ".join(
            f"WHEN `{name}` >= {threshold!r}D THEN {threshold!r}D"
            for threshold in reversed(thresholds)
        )
        bucket_columns.append(
            expr(f"CASE {cases} ELSE double('-Infinity') END").alias(name)
        )
    fill_values = {name: model.fills.get(name, 0.0) for name in model.thresholds}
    imputed = impute_numbers(impute_constant(df, list(model.categories)), fill_values)
    cells = imputed.groupBy(*bucket_columns, label).agg(count("*").alias("weight"))
    return cells.withColumn(
        "offset", pmod(xxhash64(lit(SEED), *cells.columns), lit(2**30)) / 2**30
    )


def _permute_cells(model: TreeModel, cells: DataFrame) -> DataFrame:
    """Return a baseline copy of the cells, plus one copy per split ``feature`` with that feature resampled."""
    value_counts = []
    if model.inputs:
        value_counts = count_values(
            cells, list(model.categories), list(model.thresholds), "weight"
        ).collect()
    schema = "feature string, category string, number double, low double, high double"
    intervals_df = create_small_df(
        cells.sparkSession, _cdf_intervals(value_counts), schema
    )

    sampled_weight = expr(
        "floor(weight * high + offset) - floor(weight * low + offset)"
    )
    replacements = dict.fromkeys(model.categories, col("category")) | dict.fromkeys(
        model.thresholds, col("number")
    )
    permuted_columns = {
        name: when(col("feature") == name, value).otherwise(col(name))
        for name, value in replacements.items()
    }
    return (
        cells.withColumn("feature", explode(lit([_BASELINE_FEATURE, *model.inputs])))
        .join(broadcast(intervals_df), "feature")
        .withColumn("weight", sampled_weight)
        .filter(col("weight") > 0)
        .withColumns(permuted_columns)
    )


def _cdf_intervals(value_counts: Sequence[Row]) -> list[dict]:
    """Return each value's ``low`` to ``high`` interval in its feature's cumulative distribution."""
    intervals = [{"feature": _BASELINE_FEATURE, "low": 0.0, "high": 1.0}]
    for feature in {row.feature for row in value_counts}:
        rows = sorted(
            (row for row in value_counts if row.feature == feature),
            key=lambda row: (row.category, row.number),
        )
        cumulative_counts = list(accumulate((row.n_rows for row in rows), initial=0))
        intervals += [
            {
                **row.asDict(),
                "low": low / cumulative_counts[-1],
                "high": high / cumulative_counts[-1],
            }
            for row, low, high in zip(rows, cumulative_counts, cumulative_counts[1:])
        ]
    return intervals


def explain_predictions(
    model: TreeModel, features: DataFrame, roles: Roles = PASSENGER_ROLES
) -> DataFrame:
    """Decompose each row's ``margin`` into the dataset's ``base_margin`` and one SHAP value per input.

    The first pass computes node covers (rows per node), and the second explains each row without a shuffle.
    """
    input_df = materialize(features.select(roles.key, *roles.inputs))
    feature_struct = split_features_struct([model])
    covers = compute_node_covers(model.forest, input_df, feature_struct)
    shap_df = input_df.select(
        roles.key,
        margins([model])[0].alias("margin"),
        lit(float(base_margin(model.forest, covers))).alias("base_margin"),
        compute_shap_values(model.forest, covers, feature_struct, roles.inputs).alias(
            "effects"
        ),
    )
    effect_columns = {
        f"effect_{name}": col("effects")[position]
        for position, name in enumerate(roles.inputs)
    }
    return shap_df.withColumns(effect_columns).drop("effects")
