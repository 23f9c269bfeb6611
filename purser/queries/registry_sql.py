"""DuckDB SQL equivalents of the ``registry`` queries. Sequential promotion decisions use recursive CTEs."""

from purser.queries.runs_sql import VALIDATION_REPORT, WITH_METRICS

WITH_STAGES = """
last_events AS (
  FROM stage_events QUALIFY row_number() OVER (PARTITION BY model_name, version_no ORDER BY seq DESC) = 1
),
staged AS (
  SELECT v.*, coalesce(stage, 'None') AS stage, seq NOTNULL AS decided
  FROM model_versions v LEFT JOIN last_events USING (model_name, version_no)
),
live AS (
  FROM staged WHERE stage = 'Production'
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version_no DESC) = 1
)"""

_OUTCOME = """
CASE WHEN candidate_score ISNULL THEN 'undecided'
     WHEN NOT compare_versions THEN 'forced'
     WHEN champion_version ISNULL THEN 'first'
     WHEN champion_score ISNULL THEN 'undecided'
     WHEN candidate_score::TEXT NOT LIKE '%nan' AND champion_score::TEXT NOT LIKE '%nan'
          AND candidate_score >= champion_score THEN 'promoted'
     ELSE 'rejected' END"""
_IS_PROMOTED = "outcome IN ('promoted', 'first', 'forced')"

_WITH_PROMOTION_DECISIONS = f"""
{WITH_STAGES}, {WITH_METRICS},
champions AS (
  SELECT model_name, version_no AS champion_version, score AS champion_score
  FROM live LEFT JOIN test_scores USING (run_id)
),
waiting AS (
  SELECT s.model_name, version_no, score AS candidate_score, coalesce(compare_versions, true) AS compare_versions
  FROM staged s LEFT JOIN test_scores USING (run_id) LEFT JOIN training_runs USING (run_id) WHERE NOT decided
),
highest AS (SELECT model_name, max(version_no) AS version_no FROM model_versions GROUP BY ALL),
decisions AS (
  SELECT model_name, version_no, champion_version, candidate_score, champion_score, compare_versions,
         {_OUTCOME} AS outcome
  FROM waiting JOIN highest USING (model_name, version_no) LEFT JOIN champions USING (model_name)
)"""

# Recursive CTE seeded from ``starts`` that processes ``queue`` in order, carrying the champion forward at each step.
_WITH_SEQUENTIAL_DECISIONS = f"""
turns AS (
  SELECT model_name, metric_name, 0::BIGINT AS turn, NULL::BIGINT AS version_no, NULL::BIGINT AS champion_version,
         NULL::VARCHAR AS outcome, champion_version AS next_version, champion_score AS next_score
  FROM starts
  UNION ALL
  SELECT model_name, metric_name, turn, version_no, champion_version, outcome,
         CASE WHEN {_IS_PROMOTED} THEN version_no ELSE champion_version END,
         CASE WHEN {_IS_PROMOTED} THEN candidate_score ELSE champion_score END
  FROM (
    SELECT *, {_OUTCOME} AS outcome
    FROM (
      SELECT q.*, next_version AS champion_version, next_score AS champion_score
      FROM turns t JOIN queue q ON (q.model_name, q.metric_name, q.turn) = (t.model_name, t.metric_name, t.turn + 1)))
)"""

NEW_VERSIONS = """
SELECT model_name,
       coalesce((SELECT max(version_no) FROM model_versions v WHERE v.model_name = r.model_name), 0)
         + row_number() OVER (PARTITION BY model_name ORDER BY started_at, run_id) AS version_no,
       run_id, artifact_uri || '/model' AS source_uri
FROM training_runs r ANTI JOIN model_versions USING (run_id)
WHERE run_status = 'FINISHED' AND model_name NOTNULL"""

VERSION_STAGES = f"""
WITH {WITH_STAGES}
SELECT model_name, version_no, run_id, stage,
       (SELECT description FROM stage_events e
        WHERE e.model_name = s.model_name AND e.version_no = s.version_no AND description NOTNULL
        ORDER BY seq DESC LIMIT 1) AS description,
       (SELECT count(DISTINCT seq) FROM stage_events e
        WHERE e.model_name = s.model_name AND e.version_no = s.version_no) AS n_events
FROM staged s"""

PRODUCTION_VERSIONS = f"""
WITH {WITH_STAGES}
SELECT model_name, version_no, run_id, source_uri, n_in_production
FROM (SELECT model_name, count(*) FILTER (stage = 'Production') AS n_in_production FROM staged GROUP BY ALL)
LEFT JOIN live USING (model_name)"""

VERSION_SCORES = f"""
WITH {WITH_METRICS}
SELECT model_name, version_no, run_id, score AS metric_value, score NOTNULL AS found
FROM model_versions LEFT JOIN test_scores USING (run_id)"""

PROMOTION_DECISIONS = f"WITH {_WITH_PROMOTION_DECISIONS} FROM decisions"

STAGES_AFTER_PROMOTION = f"""
WITH {_WITH_PROMOTION_DECISIONS}
SELECT s.model_name, s.version_no, stage AS stage_before,
       CASE WHEN w.version_no = s.version_no THEN 'Production'
            WHEN w.version_no NOTNULL AND stage = 'Production' THEN 'Archived'
            ELSE stage END AS stage_after
FROM staged s LEFT JOIN (FROM decisions WHERE {_IS_PROMOTED}) w USING (model_name)"""

BACKLOG_DECISIONS = f"""
WITH RECURSIVE {_WITH_PROMOTION_DECISIONS},
queue AS (
  SELECT *, '' AS metric_name, row_number() OVER (PARTITION BY model_name ORDER BY version_no) AS turn FROM waiting
),
starts AS (SELECT *, '' AS metric_name FROM highest LEFT JOIN champions USING (model_name)),
{_WITH_SEQUENTIAL_DECISIONS}
SELECT model_name, version_no, champion_version, outcome,
       CASE WHEN NOT {_IS_PROMOTED} THEN 'None'
            WHEN version_no = max(version_no) FILTER ({_IS_PROMOTED}) OVER (PARTITION BY model_name) THEN 'Production'
            ELSE 'Archived' END AS final_stage
FROM turns WHERE turn > 0"""

REPLAYED_CHAMPIONS = f"""
WITH RECURSIVE {WITH_METRICS},
queue AS (
  SELECT v.model_name, m.metric_name, version_no, metric_value AS candidate_score,
         coalesce(compare_versions, true) AS compare_versions,
         row_number() OVER (PARTITION BY v.model_name, m.metric_name ORDER BY version_no) AS turn
  FROM model_versions v CROSS JOIN (VALUES ('precision_testing'), ('recall_testing'), ('f1_testing')) m (metric_name)
  LEFT JOIN current_metrics c ON c.run_id = v.run_id AND c.metric_name = m.metric_name
  LEFT JOIN training_runs r ON r.run_id = v.run_id
),
starts AS (
  SELECT DISTINCT model_name, metric_name, NULL::BIGINT AS champion_version, NULL::DOUBLE AS champion_score FROM queue
),
{_WITH_SEQUENTIAL_DECISIONS}
SELECT model_name, metric_name, last(next_version ORDER BY turn) AS champion_version,
       last(next_score ORDER BY turn) AS champion_score, count(*) FILTER ({_IS_PROMOTED}) AS n_won,
       count(*) FILTER (outcome = 'rejected') AS n_rejected, count(*) FILTER (outcome = 'undecided') AS n_undecided
FROM turns GROUP BY model_name, metric_name"""

RELEASED_RUNS = f"""
WITH {_WITH_PROMOTION_DECISIONS},
ready AS (
  SELECT r.model_name, run_id, metric_value AS candidate_score, coalesce(compare_versions, true) AS compare_versions
  FROM training_runs r JOIN ({VALIDATION_REPORT}) USING (run_id) ANTI JOIN model_versions USING (run_id)
  WHERE run_status = 'FINISHED' AND r.model_name NOTNULL AND metric_name = 'f1_testing'
  QUALIFY row_number() OVER (PARTITION BY r.model_name ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT *, CASE WHEN {_IS_PROMOTED} THEN version_no ELSE champion_version END AS production_version
FROM (
  SELECT model_name, run_id, coalesce(h.version_no, 0) + 1 AS version_no, candidate_score, champion_version,
         champion_score, {_OUTCOME} AS outcome
  FROM ready LEFT JOIN highest h USING (model_name) LEFT JOIN champions USING (model_name))"""

ROLLBACK_TARGETS = f"""
WITH {_WITH_PROMOTION_DECISIONS},
targets AS (
  SELECT model_name, version_no AS target_version, run_id AS target_run_id, score AS target_score
  FROM staged s JOIN stage_events e USING (model_name, version_no) LEFT JOIN test_scores USING (run_id)
  WHERE s.stage = 'Archived' AND e.stage = 'Production'
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY seq DESC, version_no DESC) = 1
)
SELECT model_name, champion_version AS version_no, champion_score AS current_score, target_version, target_run_id,
       target_score
FROM champions LEFT JOIN targets USING (model_name)"""

ROLLBACK_EVENTS = f"""
WITH {WITH_STAGES}
SELECT s.model_name, s.version_no, (SELECT max(seq) + 1 FROM stage_events e WHERE e.model_name = s.model_name) AS seq,
       if(s.version_no = target_version, 'Production', 'Archived') AS stage
FROM staged s JOIN ({ROLLBACK_TARGETS}) USING (model_name)
WHERE current_score < target_score AND current_score::TEXT NOT LIKE '%nan' AND target_score::TEXT NOT LIKE '%nan'
  AND (s.version_no = target_version OR s.stage = 'Production')"""

PRODUCTION_PERIODS = """
WITH changes AS (
  FROM (SELECT DISTINCT model_name, version_no, seq, stage, event_at FROM stage_events)
  QUALIFY stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY model_name, version_no ORDER BY seq)
)
SELECT model_name, version_no, seq AS start_seq, event_at AS started_at, lead(event_at) OVER history AS ended_at,
       lead(stage) OVER history AS next_stage
FROM changes WINDOW history AS (PARTITION BY model_name, version_no ORDER BY seq)
QUALIFY stage = 'Production'"""

REGISTRY_AUDIT_FINDINGS = f"""
WITH {WITH_STAGES}, {WITH_METRICS}
SELECT model_name, version_no, 'extra_production' AS finding
FROM staged ANTI JOIN live USING (model_name, version_no) WHERE stage = 'Production'
UNION ALL
SELECT model_name, version_no, 'unknown_run' FROM model_versions ANTI JOIN training_runs USING (run_id)
UNION ALL
SELECT model_name, version_no, 'no_score'
FROM model_versions ANTI JOIN (FROM test_scores WHERE score::TEXT NOT LIKE '%nan') USING (run_id)
UNION ALL
SELECT model_name, version_no, 'orphan_events'
FROM last_events ANTI JOIN model_versions USING (model_name, version_no)"""
