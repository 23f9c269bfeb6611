"""DuckDB reference SQL for the ``monitoring`` queries."""

from purser.queries.features_sql import WITH_RECORDS, joined_features_sql
from purser.queries.runs_sql import weighted_report_sql

_WITH_DEDUPLICATED_LOG = """
final AS (
  SELECT DISTINCT * FROM (
    FROM prediction_log QUALIFY attempt_no = max(attempt_no) OVER (PARTITION BY model_name, batch_date))
),
classes AS (FROM final WHERE prediction IN (0, 1) AND passenger_id NOTNULL)"""

WITH_LABELS = """
known AS (
  SELECT passenger_id, min(survived) AS survived FROM passenger_outcomes WHERE survived IN (0, 1)
  GROUP BY ALL HAVING count(DISTINCT survived) = 1
)"""

DEDUPLICATED_LOG = f"WITH {_WITH_DEDUPLICATED_LOG} FROM final"

LATEST_PREDICTIONS = f"""
WITH {_WITH_DEDUPLICATED_LOG}
SELECT model_name, passenger_id, batch_date, version_no, prediction,
       count(DISTINCT batch_date) OVER (PARTITION BY model_name, passenger_id) AS n_days
FROM classes
QUALIFY row_number() OVER (
  PARTITION BY model_name, passenger_id
  ORDER BY batch_date DESC, scored_at DESC, version_no DESC, prediction DESC) = 1"""

LIVE_METRICS = f"""
WITH {_WITH_DEDUPLICATED_LOG}, {WITH_LABELS}, met AS (FROM final JOIN known USING (passenger_id))
SELECT model_name, batch_date, n_scored, coalesce(n_rows, 0) AS n_labelled, precision_score, recall_score, f1_score
FROM (SELECT model_name, batch_date, count(*) AS n_scored FROM final WHERE prediction IN (0, 1) GROUP BY ALL)
LEFT JOIN ({weighted_report_sql("met", "model_name, batch_date")}) USING (model_name, batch_date)"""

PREDICTION_FLIPS = f"""
WITH {_WITH_DEDUPLICATED_LOG},
daily AS (SELECT model_name, batch_date, passenger_id, max(prediction) AS class FROM classes GROUP BY ALL),
days AS (
  SELECT model_name, batch_date, lag(batch_date) OVER by_day AS previous_date,
         version_no <> lag(version_no) OVER by_day AS version_changed
  FROM (SELECT model_name, batch_date, max(version_no) AS version_no FROM classes GROUP BY ALL)
  WINDOW by_day AS (PARTITION BY model_name ORDER BY batch_date)
)
SELECT d.model_name, d.batch_date, previous_date, version_changed, count(b.class) AS n_compared,
       count(*) FILTER (b.class < a.class) AS n_to_positive, count(*) FILTER (b.class > a.class) AS n_to_negative
FROM days d JOIN daily a USING (model_name, batch_date)
LEFT JOIN daily b ON b.model_name = d.model_name AND b.batch_date = previous_date AND b.passenger_id = a.passenger_id
WHERE previous_date NOTNULL GROUP BY ALL"""

STALE_PREDICTIONS = """
SELECT model_name, version_no, batch_date, stage, count(*) AS n_rows, min(scored_at) AS first_scored_at,
       max(scored_at) AS last_scored_at
FROM (
  SELECT *, coalesce((
    SELECT arg_max(stage, seq) FROM stage_events e
    WHERE e.model_name = p.model_name AND e.version_no = p.version_no AND event_at <= scored_at), 'None') AS stage
  FROM prediction_log p)
WHERE stage <> 'Production' GROUP BY ALL"""

BATCH_HEALTH = f"""
WITH {_WITH_DEDUPLICATED_LOG}
SELECT model_name, batch_date, max(attempt_no) AS n_attempts, count(*) AS n_rows,
       count(*) FILTER (prediction IN (0, 1)) AS n_classes,
       (SELECT f.batch_date - max(e.batch_date) - 1 FROM final e
        WHERE e.model_name = f.model_name AND e.batch_date < f.batch_date)::INT AS days_skipped,
       avg(prediction) FILTER (prediction IN (0, 1)) AS positive_rate,
       (SELECT avg(e.prediction) FROM final e
        WHERE e.model_name = f.model_name AND e.prediction IN (0, 1)
          AND e.batch_date BETWEEN f.batch_date - 7 AND f.batch_date - 1) AS prior_rate
FROM final f GROUP BY model_name, batch_date"""

# Each (passenger_id, scored_at) pair gets a surrogate key that replaces passenger_id in the source rows as of that time.
_SOURCE_AS_OF_TEMPLATE = """
landed_{feed} AS (
  SELECT moment, n.* FROM moments m JOIN new_{feed} n ON m.passenger_id = n.passenger_id AND landed_at <= scored_at
  QUALIFY row_number() OVER (PARTITION BY moment ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1
),
past_{feed} AS (
  SELECT s.* REPLACE (moment AS passenger_id)
  FROM (FROM moments ANTI JOIN landed_{feed} USING (moment)) m
  JOIN passenger_{feed} s ON m.passenger_id = s.passenger_id
  UNION ALL BY NAME SELECT * EXCLUDE (moment) REPLACE (moment AS passenger_id) FROM landed_{feed}
)"""
_FEEDS = ("tickets", "demographics", "outcomes")
POINT_IN_TIME_FEATURES = f"""
WITH {WITH_RECORDS}, {_WITH_DEDUPLICATED_LOG},
moments AS MATERIALIZED (
  SELECT row_number() OVER () AS moment, * FROM (SELECT DISTINCT passenger_id, scored_at FROM final)
),
{", ".join(_SOURCE_AS_OF_TEMPLATE.format(feed=feed) for feed in _FEEDS)},
updates AS (
  SELECT moment, max(landed_at) AS updated_at
  FROM ({" UNION ALL ".join(f"SELECT moment, landed_at FROM landed_{feed}" for feed in _FEEDS)}) GROUP BY moment
)
SELECT model_name, version_no, batch_date, l.scored_at, prediction, l.passenger_id, f.* EXCLUDE (passenger_id),
       f.passenger_id NOTNULL AS found, updated_at
FROM final l
LEFT JOIN moments m ON l.passenger_id = m.passenger_id AND l.scored_at = m.scored_at
LEFT JOIN ({joined_features_sql("past_tickets", "past_demographics", "past_outcomes")}) f ON f.passenger_id = m.moment
LEFT JOIN updates u ON u.moment = f.passenger_id"""
