"""DuckDB SQL batch equivalents of the ``streams`` jobs, computing their final results over the full input."""

from purser.queries.features_sql import WITH_RECORDS, joined_features_sql
from purser.queries.monitoring_sql import WITH_LABELS
from purser.queries.registry_sql import WITH_STAGES
from purser.queries.runs_sql import CONFUSION_COUNTS, weighted_report_sql
from purser.queries.scoring_sql import MAIN_PRODUCTION_VERSION, build_scored_cte

_LATEST_FEATURES = joined_features_sql(
    *[
        f"(FROM newest WHERE feed = '{feed}')"
        for feed in ("tickets", "demographics", "outcomes")
    ]
)

INGESTED_RECORDS = (
    f"WITH {WITH_RECORDS} SELECT * EXCLUDE (landed_at), landed_at FROM records"
)

CURRENT_FEATURE_ROWS = f"""
WITH {WITH_RECORDS}
FROM ({_LATEST_FEATURES})
JOIN (SELECT passenger_id, max(landed_at) AS updated_at FROM newest GROUP BY ALL) USING (passenger_id)"""

ARRIVAL_PREDICTIONS = f"""
WITH RECURSIVE {WITH_RECORDS}, {build_scored_cte(MAIN_PRODUCTION_VERSION, _LATEST_FEATURES)}
SELECT passenger_id, version_no, name_multiple NOTNULL AS has_demographics, prediction AS predictions FROM scored"""

SCORING_PROGRESS = """
SELECT model_name, to_timestamp(floor(epoch(scored_at) / 900) * 900) AS window_start, count(*) AS n_rows,
       count(*) FILTER (prediction = 1) AS n_positive,
       count(*) FILTER (prediction ISNULL OR prediction NOT IN (0, 1)) AS n_unusable
FROM (SELECT DISTINCT * FROM prediction_log) GROUP BY ALL"""

VERSION_METRICS = f"""
WITH {WITH_LABELS}, met AS (FROM prediction_log JOIN known USING (passenger_id))
SELECT model_name, version_no, {CONFUSION_COUNTS}, any_value(f1_score) AS f1_score
FROM met JOIN ({weighted_report_sql("met", "model_name, version_no")}) USING (model_name, version_no) GROUP BY ALL"""

PRODUCTION_POINTERS = f"""
WITH {WITH_STAGES}
SELECT model_name, version_no, run_id, last_seq
FROM (
  SELECT model_name, max(seq) AS last_seq
  FROM stage_events SEMI JOIN model_versions USING (model_name, version_no) GROUP BY ALL
) LEFT JOIN live USING (model_name)"""
