"""DuckDB SQL equivalents of the ``scoring`` queries. Tree traversal uses a recursive CTE."""

from purser.queries.features_sql import (
    CATEGORICAL_COLUMNS,
    FEATURE_ROWS,
    union_per_column,
)
from purser.queries.registry_sql import WITH_STAGES
from purser.queries.runs_sql import CONFUSION_COUNTS, WITH_METRICS, weighted_report_sql

MAIN_PRODUCTION_VERSION = "SELECT * FROM live WHERE model_name = 'survival_main'"


def build_scored_cte(versions_query: str, features_query: str = FEATURE_ROWS) -> str:
    """Build the ``scored`` CTE: a ``prediction`` per feature row and ``versions_query`` row whose run has an artifact."""
    category_cases = " ".join(
        f"WHEN '{name}' THEN {name}" for name in CATEGORICAL_COLUMNS
    )
    return f"""
    {WITH_STAGES}, wanted AS ({versions_query}),
    numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM ({features_query})),
    nodes AS (
      SELECT run_id, age_fill, fare_fill, unnest(nodes, recursive := true)
      FROM model_artifacts SEMI JOIN wanted USING (run_id)
    ),
    walk AS (
      SELECT row_no, run_id, tree_no, node_no FROM numbered, nodes WHERE node_no = 1
      UNION ALL
      SELECT row_no, run_id, tree_no, 2 * node_no + (
        CASE WHEN category NOTNULL THEN coalesce(CASE feature {category_cases} END, 'missing') = category
             WHEN feature = 'age' THEN coalesce(age, age_fill) >= threshold
             WHEN feature = 'fare_rounded'
               THEN coalesce(if(fare_rounded::TEXT LIKE '%nan', NULL, fare_rounded), fare_fill) >= threshold
             ELSE coalesce(name_multiple::DOUBLE, 0) >= threshold END)::INT
      FROM walk JOIN nodes USING (run_id, tree_no, node_no) JOIN numbered USING (row_no) WHERE feature NOTNULL
    ),
    leaves AS (
      SELECT row_no, run_id, tree_no, leaf_value
      FROM walk JOIN nodes USING (run_id, tree_no, node_no) WHERE feature ISNULL
    ),
    classes AS (SELECT row_no, run_id, (sum(leaf_value) > 0)::DOUBLE AS prediction FROM leaves GROUP BY ALL),
    scored AS (FROM wanted JOIN classes USING (run_id) JOIN numbered USING (row_no))"""


_WITH_MAIN_SCORES = f"WITH RECURSIVE {build_scored_cte(MAIN_PRODUCTION_VERSION)}"
_MAIN_VALID_PREDICTIONS = (
    "FROM prediction_log WHERE model_name = 'survival_main' AND prediction IN (0, 1)"
)

PRODUCTION_PREDICTIONS = f"""
{_WITH_MAIN_SCORES}
SELECT numbered.* EXCLUDE (row_no), prediction AS predictions FROM numbered JOIN classes USING (row_no)"""

RELEASE_COUNTS = f"""
{_WITH_MAIN_SCORES}
SELECT model_name, version_no, run_id, count(*) AS n_feature_rows, count(*) AS n_written,
       count(*) FILTER (prediction = 0) AS n_predicted_0, count(*) FILTER (prediction = 1) AS n_predicted_1
FROM scored GROUP BY ALL"""

HISTORY_AFTER_DAILY_RUN = f"""
{_WITH_MAIN_SCORES}
SELECT batch_date, version_no, passenger_id, prediction
FROM prediction_log WHERE model_name = 'survival_main' AND batch_date <> DATE '2025-07-01'
UNION ALL SELECT DATE '2025-07-01', version_no, passenger_id, prediction FROM scored"""

UNSCORED_PREDICTIONS = f"""
{_WITH_MAIN_SCORES}
SELECT passenger_id, version_no, prediction
FROM scored ANTI JOIN ({_MAIN_VALID_PREDICTIONS}) USING (passenger_id) WHERE passenger_id NOTNULL"""

_PRODUCTION_VERSIONS_ON_MISSED_DAYS = f"""
SELECT batch_date, version_no, run_id
FROM (
  SELECT batch_date, version_no, run_id, stage
  FROM (SELECT DATE '2025-06-02' + range::INT AS batch_date FROM range(29) EXCEPT SELECT batch_date {_MAIN_VALID_PREDICTIONS}),
       stage_events JOIN model_versions USING (model_name, version_no)
  WHERE model_name = 'survival_main' AND epoch_us(event_at) <= epoch_us(batch_date + TIME '00:00:35')
  QUALIFY row_number() OVER (PARTITION BY batch_date, version_no ORDER BY seq DESC) = 1)
WHERE stage = 'Production' QUALIFY row_number() OVER (PARTITION BY batch_date ORDER BY version_no DESC) = 1"""
MISSED_DAY_PREDICTIONS = f"""
WITH RECURSIVE {build_scored_cte(_PRODUCTION_VERSIONS_ON_MISSED_DAYS)}
SELECT batch_date, version_no, passenger_id, prediction FROM scored"""

ALL_MODEL_PREDICTIONS = f"""
WITH RECURSIVE {build_scored_cte("FROM live")}
SELECT model_name, version_no, passenger_id, prediction AS predictions FROM scored"""

PRIORITY_RULE_PREDICTIONS = f"""
SELECT *, coalesce(age < 13 OR (sex = 'female' AND pclass IN ('1', '2')), false)::DOUBLE AS predictions
FROM ({FEATURE_ROWS})"""

MAJORITY_MODEL_PREDICTIONS = f"""
SELECT *,
       (SELECT coalesce(max(version_no), 0) + 1 FROM model_versions WHERE model_name = 'survival_main') AS version_no,
       (count(*) FILTER (survived = 1) OVER pair > count(*) FILTER (survived = 0) OVER pair)::DOUBLE AS predictions
FROM ({FEATURE_ROWS}) WINDOW pair AS (PARTITION BY sex, pclass)"""

_PRODUCTION_AND_LATEST_VERSIONS = """
SELECT model_name, version_no, run_id, true AS is_live FROM live
UNION ALL SELECT model_name, version_no, run_id, false FROM model_versions
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version_no DESC) = 1"""
SHADOW_COUNTS = f"""
WITH RECURSIVE {build_scored_cte(_PRODUCTION_AND_LATEST_VERSIONS)}
SELECT model_name, a.prediction::INT AS champion_class, b.prediction::INT AS candidate_class,
       a.version_no AS champion_version, b.version_no AS candidate_version, count(*) AS n_rows,
       count(*) FILTER (a.survived IN (0, 1)) AS n_labelled, count(*) FILTER (a.survived = 1) AS n_survived
FROM scored a JOIN scored b USING (model_name, row_no)
WHERE a.is_live AND NOT b.is_live AND a.version_no <> b.version_no GROUP BY ALL"""

_LABELLED_MARGINS = """
margins AS (
  FROM (SELECT row_no, run_id, sum(leaf_value) AS margin FROM leaves GROUP BY ALL)
  JOIN wanted USING (run_id) JOIN numbered USING (row_no) WHERE survived IN (0, 1)
)"""
_PAIRED_AUC_COMPONENTS = """
worths AS (
  -- The rank among all rows, less that within the own class, is the number of the other class below.
  SELECT model_name, row_no, survived, is_live,
         (rank() OVER everyone + count(*) OVER everyone - rank() OVER own - count(*) OVER own) / 2
         / nullif(count(*) OVER (PARTITION BY model_name, is_live)
                  - count(*) OVER (PARTITION BY model_name, is_live, survived), 0) AS share_below
  FROM margins
  WINDOW everyone AS (PARTITION BY model_name, is_live ORDER BY margin),
         own AS (PARTITION BY model_name, is_live, survived ORDER BY margin)
),
paired AS (
  SELECT model_name, survived, max(share_below) FILTER (NOT is_live) AS candidate,
         max(share_below) FILTER (is_live) AS champion
  FROM worths GROUP BY model_name, row_no, survived
)"""
VERSION_AUCS = f"""
WITH RECURSIVE {build_scored_cte(_PRODUCTION_AND_LATEST_VERSIONS)}, {_LABELLED_MARGINS},
challenged AS (
  SELECT model_name, b.version_no AS candidate_version, a.version_no AS champion_version
  FROM wanted a JOIN wanted b USING (model_name)
  WHERE a.is_live AND NOT b.is_live AND a.version_no <> b.version_no
    AND a.run_id IN (SELECT run_id FROM nodes) AND b.run_id IN (SELECT run_id FROM nodes)
),
{_PAIRED_AUC_COMPONENTS}
SELECT model_name, candidate_version, champion_version,
       count(*) FILTER (survived = 1) AS n_positive, count(*) FILTER (survived = 0) AS n_negative,
       avg(candidate) FILTER (survived = 1) AS candidate_auc, avg(champion) FILTER (survived = 1) AS champion_auc,
       sqrt(var_samp(candidate - champion) FILTER (survived = 1) / n_positive
            + var_samp(candidate - champion) FILTER (survived = 0) / n_negative) AS standard_error,
       coalesce(candidate_auc >= champion_auc - 1e-12, false) AS would_promote
FROM challenged LEFT JOIN paired USING (model_name) GROUP BY model_name, candidate_version, champion_version"""

AUC_DECISIONS = f"""
WITH RECURSIVE {build_scored_cte(_PRODUCTION_AND_LATEST_VERSIONS)}, {_LABELLED_MARGINS}, {_PAIRED_AUC_COMPONENTS},
areas AS (
  SELECT model_name, avg(candidate) FILTER (survived = 1) AS candidate_score,
         avg(champion) FILTER (survived = 1) AS champion_score,
         sqrt(var_samp(candidate - champion) FILTER (survived = 1) / count(*) FILTER (survived = 1)
              + var_samp(candidate - champion) FILTER (survived = 0) / count(*) FILTER (survived = 0)) AS standard_error
  FROM paired WHERE candidate NOTNULL GROUP BY model_name
),
pending AS (
  FROM staged QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version_no DESC) = 1 AND NOT decided
)
SELECT model_name, version_no, champion_version, candidate_score, champion_score, standard_error,
       CASE WHEN candidate_score ISNULL THEN 'undecided'
            WHEN NOT compare_versions THEN 'forced'
            WHEN champion_version ISNULL THEN 'first'
            WHEN standard_error ISNULL THEN 'undecided'
            WHEN candidate_score - champion_score >= 1.64 * standard_error - 1e-12 THEN 'promoted'
            ELSE 'rejected' END AS outcome
FROM pending
LEFT JOIN (SELECT run_id, compare_versions FROM training_runs) USING (run_id)
LEFT JOIN (SELECT model_name, version_no AS champion_version FROM live) USING (model_name)
LEFT JOIN areas USING (model_name)"""

_SEGMENT_MARGINS = """
SELECT '{column}' AS feature, coalesce({column}, 'missing') AS category, survived, margin FROM margins"""
SEGMENT_AUCS = f"""
{_WITH_MAIN_SCORES}, {_LABELLED_MARGINS}
SELECT feature, category, count(*) FILTER (survived = 1) AS n_positive, count(*) FILTER (survived = 0) AS n_negative,
       (sum(survived * mid_rank) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (
  SELECT *, (rank() OVER segment + count(*) OVER segment) / 2 AS mid_rank
  FROM ({union_per_column(_SEGMENT_MARGINS, CATEGORICAL_COLUMNS)}) WINDOW segment AS (PARTITION BY feature, category ORDER BY margin)
) GROUP BY feature, category"""

RESCORED_VERSIONS = f"""
WITH RECURSIVE {build_scored_cte("FROM staged SEMI JOIN model_artifacts USING (run_id)")}, {WITH_METRICS}
SELECT model_name, version_no, stage, score AS stored_f1, coalesce(r.n_rows, 0) AS n_rows,
       coalesce(f1_score, 0) AS rescored_f1,
       row_number() OVER (PARTITION BY model_name ORDER BY rescored_f1 DESC, version_no DESC) = 1 AS is_best
FROM wanted LEFT JOIN ({weighted_report_sql("scored", "model_name, version_no")}) r USING (model_name, version_no)
LEFT JOIN test_scores USING (run_id)"""

_SEGMENT_PREDICTIONS = "SELECT '{column}' AS feature, coalesce({column}, 'missing') AS category, survived, prediction FROM scored"
SEGMENT_METRICS = f"""
{_WITH_MAIN_SCORES},
segments AS ({union_per_column(_SEGMENT_PREDICTIONS, CATEGORICAL_COLUMNS)} UNION ALL SELECT 'all', 'all', survived, prediction FROM scored)
SELECT feature, category, n_rows, n_survived, n_predicted, precision_score, recall_score, f1_score
FROM ({weighted_report_sql("segments", "feature, category")})
JOIN (
  SELECT feature, category, sum(survived)::BIGINT AS n_survived, sum(prediction)::BIGINT AS n_predicted
  FROM segments WHERE survived IN (0, 1) GROUP BY ALL
) USING (feature, category)
UNION ALL SELECT 'all', 'all', 0, 0, 0, 0, 0, 0 WHERE NOT EXISTS (FROM scored WHERE survived IN (0, 1))"""

STAGED_METRICS = f"""
{_WITH_MAIN_SCORES}
SELECT tree_no, count(margin) AS n_rows, count(*) FILTER ((margin > 0)::INT = survived) AS n_correct,
       avg(ln(1 + exp(CASE survived WHEN 1 THEN -margin ELSE margin END))) AS log_loss
FROM (SELECT DISTINCT tree_no FROM nodes) LEFT JOIN (
  SELECT tree_no, survived, sum(leaf_value) OVER (PARTITION BY row_no ORDER BY tree_no) AS margin
  FROM leaves JOIN numbered USING (row_no) WHERE survived IN (0, 1)
) USING (tree_no) GROUP BY tree_no"""

_WITH_PROBABILITIES = f"""
{_WITH_MAIN_SCORES},
chances AS (
  SELECT survived, 1 / (1 + exp(-sum(leaf_value))) AS probability
  FROM leaves JOIN numbered USING (row_no) WHERE survived IN (0, 1) GROUP BY row_no, survived
)"""

CALIBRATION = f"""
{_WITH_PROBABILITIES}
SELECT greatest(ceil(probability * 10), 1)::INT AS tenth, count(*) AS n_rows, avg(probability) AS mean_probability,
       avg(survived) AS positive_rate, avg((probability - survived) ** 2) AS brier_score
FROM chances GROUP BY tenth"""

THRESHOLD_SWEEP = f"""
{_WITH_PROBABILITIES},
cut AS (
  SELECT range::INT AS threshold_pct, survived, (probability * 100 > range)::INT AS prediction
  FROM chances, range(5, 100, 5)
)
SELECT * EXCLUDE (n_rows)
FROM (SELECT threshold_pct, {CONFUSION_COUNTS} FROM cut GROUP BY threshold_pct)
JOIN ({weighted_report_sql("cut", "threshold_pct")}) USING (threshold_pct)"""
