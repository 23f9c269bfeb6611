"""DuckDB reference SQL for the deterministic ``models`` queries."""

from purser.queries.features_sql import FEATURE_ROWS, WITH_FEATURES
from purser.queries.preprocessing_sql import FEATURE_VECTORS
from purser.queries.runs_sql import weighted_report_sql

FINITE_VECTORS = f"""
SELECT * REPLACE ([least(greatest(value, -1e300), 1e300) FOR value IN slot_values] AS slot_values)
FROM ({FEATURE_VECTORS})"""

CLASS_PROBABILITIES = f"""
SELECT passenger_id, sex, pclass, [1 - rate, rate] AS probabilities
FROM (
  SELECT *, coalesce(avg(survived) FILTER (survived IN (0, 1)) OVER (PARTITION BY sex, pclass), 0.5) AS rate
  FROM ({FEATURE_ROWS}))"""

DECK_BASELINE_REPORT = f"""
WITH known AS (FROM ({FEATURE_ROWS}) WHERE pclass IN ('1', '2', '3')),
guessed AS (
  SELECT pclass, first(pclass) OVER (PARTITION BY cabin_char ORDER BY n_alike DESC, pclass) AS guess
  FROM (SELECT *, count(*) OVER (PARTITION BY cabin_char, pclass) AS n_alike FROM known)
)
SELECT class_label, count(*) FILTER (pclass = class_label) AS n_true,
       count(*) FILTER (guess = class_label) AS n_predicted,
       count(*) FILTER (pclass = class_label AND guess = class_label) AS n_correct,
       coalesce(n_correct / nullif(n_predicted, 0), 0) AS precision_score, n_correct / n_true AS recall_score,
       2 * n_correct / (n_true + n_predicted) AS f1_score
FROM guessed, (SELECT DISTINCT pclass AS class_label FROM known) GROUP BY class_label"""

_OUT_OF_FOLD_SOURCE = "FROM teachers t WHERE t.fold_no <> r.left_out"
_ENCODING_TEMPLATE = f"""(
  SELECT (coalesce(sum(t.survived), 0) + 10 * r.rate) / (count(*) + 10)
  {_OUT_OF_FOLD_SOURCE} AND coalesce(t.{{column}}, 'missing') = coalesce(r.{{column}}, 'missing')
) AS {{column}}_code"""
OUT_OF_FOLD_ENCODINGS = f"""
WITH dealt AS (
  SELECT passenger_id, survived, ticket, upper(nullif(regexp_extract(ticket, '[A-Za-z]+'), '')) AS ticket_chars,
         -- CRC-32, a bit at a time: each byte's lowest first, under the reflected polynomial.
         (1 + coalesce(xor(list_reduce(
            [(('0x' || hex(passenger_id)[2 * (i // 8) + 1:2 * (i // 8) + 2])::BIGINT >> (i % 8)) & 1
             FOR i IN range(8 * strlen(passenger_id))],
            lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384), 4294967295::BIGINT
         ), 4294967295), 0) % 4)::INT AS fold_no,
         if(survived IN (0, 1), fold_no, 0) AS left_out
  FROM passenger_tickets LEFT JOIN passenger_demographics USING (passenger_id)
  LEFT JOIN passenger_outcomes USING (passenger_id)
),
teachers AS (FROM dealt WHERE left_out > 0),
rated AS (SELECT *, coalesce((SELECT avg(t.survived) {_OUT_OF_FOLD_SOURCE}), 0.5) AS rate FROM dealt r)
SELECT passenger_id, survived, ticket, ticket_chars, fold_no,
       {_ENCODING_TEMPLATE.format(column="ticket")}, {_ENCODING_TEMPLATE.format(column="ticket_chars")}
FROM rated r"""


def majority_f1_sql(group_columns: str) -> str:
    """Return SQL for the weighted F1, over all labelled rows, of predicting each group's majority class."""
    return f"""
    WITH {WITH_FEATURES},
    answered AS (
      SELECT 1 AS everyone, survived, (avg(survived) OVER (PARTITION BY {group_columns}) > 0.5)::INT AS prediction
      FROM labelled
    )
    SELECT f1_score FROM ({weighted_report_sql("answered", "everyone")})"""
