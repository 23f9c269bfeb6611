"""DuckDB SQL equivalents of the ``runs`` queries."""


def class_report_sql(
    relation: str, group_by: str, prediction_col: str = "prediction"
) -> str:
    """Build SQL for counts and metrics per group and class, given a relation with ``survived`` and a prediction column."""
    return f"""
    SELECT {group_by}, class_label, count(*) FILTER (survived = class_label) AS n_true,
           count(*) FILTER ({prediction_col} = class_label) AS n_predicted,
           count(*) FILTER (survived = class_label AND {prediction_col} = class_label) AS n_correct,
           coalesce(n_correct / nullif(n_predicted, 0), 0) AS precision_score,
           coalesce(n_correct / nullif(n_true, 0), 0) AS recall_score,
           coalesce(2 * n_correct / nullif(n_true + n_predicted, 0), 0) AS f1_score
    FROM {relation}, (VALUES (0), (1)) classes (class_label)
    WHERE survived IN (0, 1) AND {prediction_col} IN (0, 1)
    GROUP BY {group_by}, class_label"""


def weighted_report_sql(
    relation: str, group_by: str, prediction_col: str = "prediction"
) -> str:
    return f"""
    SELECT {group_by}, sum(n_true)::BIGINT AS n_rows, sum(n_true * precision_score) / n_rows AS precision_score,
           sum(n_true * recall_score) / n_rows AS recall_score, sum(n_true * f1_score) / n_rows AS f1_score
    FROM ({class_report_sql(relation, group_by, prediction_col)}) GROUP BY {group_by}"""


CONFUSION_COUNTS = """
count(*) FILTER (survived = 1 AND prediction = 1) AS n_true_positive,
count(*) FILTER (survived = 0 AND prediction = 1) AS n_false_positive,
count(*) FILTER (survived = 1 AND prediction = 0) AS n_false_negative,
count(*) FILTER (survived = 0 AND prediction = 0) AS n_true_negative"""

WITH_METRICS = """
current_metrics AS (
  FROM run_metrics
  QUALIFY row_number() OVER (PARTITION BY run_id, metric_name ORDER BY logged_at DESC, metric_value DESC) = 1
),
test_scores AS (SELECT run_id, metric_value AS score FROM current_metrics WHERE metric_name = 'f1_testing')"""

PER_CLASS_REPORT = class_report_sql("run_predictions", "run_id, split_name")
WEIGHTED_METRICS = weighted_report_sql("run_predictions", "run_id, split_name")

VALIDATION_REPORT = f"""
SELECT run_id, replace(measure, 'score', split_name) AS metric_name,
       round_even(round(score * 100, 7), 0) / 100 AS metric_value
FROM (UNPIVOT ({WEIGHTED_METRICS}) ON precision_score, recall_score, f1_score INTO NAME measure VALUE score)
WHERE split_name IN ('training', 'testing')"""

METRICS_AFTER_LOGGING = f"""
WITH {WITH_METRICS}, report AS ({VALIDATION_REPORT}),
ledger AS (
  SELECT run_id, metric_name, metric_value, true AS is_new FROM report
  UNION ALL
  SELECT run_id, metric_name, metric_value, false FROM current_metrics ANTI JOIN report USING (run_id, metric_name)
)
SELECT run_id, metric_name, experiment, metric_value, is_new FROM ledger LEFT JOIN training_runs USING (run_id)"""

_WITH_SCORED_RUNS = f"""
{WITH_METRICS},
scored AS (
  FROM training_runs JOIN test_scores USING (run_id) WHERE run_status = 'FINISHED' AND score::TEXT NOT LIKE '%nan'
)"""

LEADERBOARD = f"""
WITH {_WITH_SCORED_RUNS}
SELECT experiment, (row_number() OVER (PARTITION BY experiment ORDER BY score DESC, started_at, run_id))::INT AS place,
       run_id, model_name, score AS f1_testing, metric_value AS f1_training,
       count(*) OVER (PARTITION BY experiment) AS n_ranked
FROM scored LEFT JOIN (FROM current_metrics WHERE metric_name = 'f1_training') USING (run_id)
QUALIFY place <= 3"""

PARAMETER_COMPARISON = f"""
WITH {_WITH_SCORED_RUNS}
SELECT params.n_estimators, params.max_depth, count(*) AS n_runs, count(DISTINCT experiment) AS n_experiments,
       avg(score) AS mean_f1, median(score) AS median_f1, max(score) AS best_f1
FROM scored WHERE params.n_estimators NOTNULL AND params.max_depth NOTNULL GROUP BY ALL"""
