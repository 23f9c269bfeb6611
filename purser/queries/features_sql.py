"""DuckDB reference SQL for the ``features`` queries, run against views named after the tables."""


def joined_features_sql(tickets: str, demographics: str, outcomes: str) -> str:
    """Return SQL that joins the ticket, demographic and outcome relations into feature rows."""
    return f"""
    SELECT t.*, d.* EXCLUDE (passenger_id), o.survived
    FROM ({ticket_features_sql(tickets)}) t
    LEFT JOIN ({demographic_features_sql(demographics)}) d ON t.passenger_id = d.passenger_id
    LEFT JOIN {outcomes} o ON t.passenger_id = o.passenger_id"""


def ticket_features_sql(tickets: str) -> str:
    return f"""
    SELECT passenger_id, fare, embarked, pclass, parch,
           upper(nullif(regexp_extract(ticket, '[A-Za-z]+'), '')) AS ticket_chars,
           substring(cabin, 1, 1) AS cabin_char,
           coalesce(length(cabin) - length(replace(cabin, ' ', '')) + 1, 0)::VARCHAR AS cabin_multi,
           round(fare) AS fare_rounded
    FROM {tickets}"""


def demographic_features_sql(demographics: str) -> str:
    return f"""
    SELECT passenger_id, full_name, sex, CASE WHEN age::TEXT NOT LIKE '%nan' THEN age END AS age, sibsp,
           regexp_extract(full_name, '([A-Za-z]+)[.]', 1) AS name_prefix,
           nullif(regexp_extract(full_name, '[(]([A-Za-z ]+)[)]', 1), '') AS name_secondary,
           CASE WHEN regexp_matches(full_name, '[(][A-Za-z ]+[)]') THEN '1' ELSE '0' END AS name_multiple
    FROM {demographics}"""


def union_per_column(template: str, columns) -> str:
    """Render the template per column, substituting ``{column}`` and ``{position}``, and combine with UNION ALL."""
    return " UNION ALL ".join(
        template.format(column=name, position=index)
        for index, name in enumerate(columns)
    )


CATEGORICAL_COLUMNS = (
    "name_prefix",
    "sex",
    "cabin_char",
    "cabin_multi",
    "embarked",
    "parch",
    "pclass",
    "sibsp",
)
_TEXT_COLUMNS = (
    "passenger_id",
    "ticket_chars",
    "full_name",
    "name_secondary",
    "name_multiple",
    *CATEGORICAL_COLUMNS,
)

TICKET_FEATURES = ticket_features_sql("passenger_tickets")
DEMOGRAPHIC_FEATURES = demographic_features_sql("passenger_demographics")
FEATURE_ROWS = joined_features_sql(
    "passenger_tickets", "passenger_demographics", "passenger_outcomes"
)
WITH_FEATURES = f"features AS ({FEATURE_ROWS}), labelled AS (SELECT * FROM features WHERE survived IN (0, 1))"

WITH_RECORDS = """
cut AS (
  SELECT *, regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS quoting_ok,
         [nullif(CASE WHEN piece LIKE '"%' THEN replace(piece[2:-2], '""', '"') ELSE piece END, '')
          FOR piece IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)] AS f
  FROM csv_lines WHERE line_no > 1 AND line_text <> ''
),
checked AS (
  SELECT *, CASE
    WHEN feed NOT IN ('tickets', 'demographics', 'outcomes') THEN 'feed'
    WHEN NOT quoting_ok THEN 'quoting'
    WHEN len(f) <> CASE feed WHEN 'tickets' THEN 7 WHEN 'demographics' THEN 5 ELSE 2 END THEN 'field_count'
    WHEN feed = 'tickets' AND NOT regexp_full_match(f[3], 'NaN|-?[0-9]+([.][0-9]+)?') THEN 'number'
    WHEN feed = 'demographics' AND NOT regexp_full_match(f[4], 'NaN|-?[0-9]+([.][0-9]+)?') THEN 'number'
    WHEN feed = 'outcomes' AND NOT regexp_full_match(f[2], '-?[0-9]{1,9}') THEN 'number'
  END AS reason FROM cut
),
new_tickets AS (
  SELECT file_id, line_no, feed, landed_at, f[1] AS passenger_id, f[2] AS ticket, try_cast(f[3] AS DOUBLE) AS fare,
         f[4] AS cabin, f[5] AS embarked, f[6] AS pclass, f[7] AS parch
  FROM checked WHERE reason IS NULL AND feed = 'tickets'
),
new_demographics AS (
  SELECT file_id, line_no, feed, landed_at, f[1] AS passenger_id, f[2] AS full_name, f[3] AS sex,
         try_cast(f[4] AS DOUBLE) AS age, f[5] AS sibsp
  FROM checked WHERE reason IS NULL AND feed = 'demographics'
),
new_outcomes AS (
  SELECT file_id, line_no, feed, landed_at, f[1] AS passenger_id, try_cast(f[2] AS INTEGER) AS survived
  FROM checked WHERE reason IS NULL AND feed = 'outcomes'
),
records AS (FROM new_tickets UNION ALL BY NAME FROM new_demographics UNION ALL BY NAME FROM new_outcomes),
newest AS (
  FROM records WHERE passenger_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY feed, passenger_id ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1
)"""
WITH_DELIVERED = f"{WITH_RECORDS}, delivered AS ({joined_features_sql('new_tickets', 'new_demographics', 'new_outcomes')})"

TYPED_RECORDS = f"WITH {WITH_RECORDS} SELECT * EXCLUDE (landed_at) FROM records"
REJECTED_LINES = f"""
WITH {WITH_RECORDS} SELECT file_id, line_no, feed, line_text, reason FROM checked WHERE reason NOTNULL"""
DELIVERED_FEATURE_ROWS = f"WITH {WITH_DELIVERED} FROM delivered"

DELIVERY_REPORT = f"""
WITH {WITH_RECORDS},
files AS (
  SELECT l.file_id, l.feed, list(l.line_text ORDER BY l.line_no) AS lines,
         count(*) FILTER (l.line_no > 1 AND l.line_text = '') AS n_empty,
         count(*) FILTER (j.file_id NOTNULL AND reason ISNULL) AS n_good,
         count(reason) AS n_bad,
         count(*) FILTER (l.line_no = 1 AND (l.feed, l.line_text) IN (
           ('tickets', 'PassengerId,Ticket,Fare,Cabin,Embarked,Pclass,Parch'),
           ('demographics', 'PassengerId,Name,Sex,Age,SibSp'),
           ('outcomes', 'PassengerId,Survived'))) > 0 AS header_ok
  FROM csv_lines l LEFT JOIN checked j ON l.file_id = j.file_id AND l.line_no = j.line_no
  GROUP BY l.file_id, l.feed
)
SELECT * EXCLUDE (lines), min(file_id) OVER (PARTITION BY feed, lines) AS first_copy_id FROM files"""

_UPDATED_SOURCE = """
updated_{column} AS (
  FROM passenger_{column} ANTI JOIN (FROM newest WHERE feed = '{column}') USING (passenger_id)
  UNION ALL BY NAME FROM newest WHERE feed = '{column}'
)"""
MERGED_FEATURE_ROWS = f"""
WITH {WITH_RECORDS},
{", ".join(_UPDATED_SOURCE.format(column=feed) for feed in ("tickets", "demographics", "outcomes"))}
SELECT *, coalesce(passenger_id IN (SELECT passenger_id FROM newest), false) AS touched
FROM ({joined_features_sql("updated_tickets", "updated_demographics", "updated_outcomes")})"""

KEY_AUDIT = union_per_column(
    """
    SELECT '{column}' AS source_name, count(*) AS n_rows, count(*) - count(passenger_id) AS n_null_ids,
      count(DISTINCT passenger_id) AS n_ids,
      (SELECT count(*) FROM (SELECT 1 FROM {column} GROUP BY passenger_id HAVING count(passenger_id) > 1))
        AS n_repeated_ids,
      (SELECT count(*) FROM (
        SELECT 1 FROM (SELECT DISTINCT * FROM {column}) GROUP BY passenger_id HAVING count(passenger_id) > 1))
        AS n_conflicting_ids,
      (SELECT count(DISTINCT passenger_id) FROM {column} ANTI JOIN passenger_tickets t USING (passenger_id))
        AS n_ids_without_ticket,
      (SELECT count(DISTINCT passenger_id) FROM passenger_tickets t ANTI JOIN {column} USING (passenger_id))
        AS n_ticket_ids_absent
    FROM {column}""",
    ("passenger_tickets", "passenger_demographics", "passenger_outcomes"),
)

JOIN_FANOUT = f"""
WITH {WITH_FEATURES}
SELECT passenger_id,
       (SELECT count(*) FROM passenger_tickets s WHERE s.passenger_id = f.passenger_id) AS n_tickets,
       (SELECT count(*) FROM passenger_demographics s WHERE s.passenger_id = f.passenger_id) AS n_demographics,
       (SELECT count(*) FROM passenger_outcomes s WHERE s.passenger_id = f.passenger_id) AS n_outcomes,
       count(*) AS n_feature_rows,
       count(DISTINCT survived) FILTER (survived IN (0, 1)) = 2 AS label_conflict
FROM features f WHERE passenger_id NOTNULL GROUP BY passenger_id HAVING count(*) > 1"""

_TEXT_PROFILE = """
SELECT '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null, 0::BIGINT AS n_nan,
       count(*) FILTER ({column} = '') AS n_empty, count(DISTINCT {column}) AS n_distinct,
       NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean_value
FROM features"""
_NUMBER_PROFILE = """
SELECT '{column}', count(*), count(*) - count(x), count(*) FILTER (x::TEXT LIKE '%nan'), 0,
       count(DISTINCT x) FILTER (x::TEXT NOT LIKE '%nan'),
       min(x) FILTER (finite), max(x) FILTER (finite), avg(x) FILTER (finite)
FROM (SELECT {column}::DOUBLE AS x, x::TEXT NOT SIMILAR TO '-?(nan|inf)' AS finite FROM features)"""
FEATURE_PROFILE = f"""
WITH {WITH_FEATURES}
{union_per_column(_TEXT_PROFILE, _TEXT_COLUMNS)}
UNION ALL {union_per_column(_NUMBER_PROFILE, ("fare", "fare_rounded", "age", "survived"))}"""

_TEXT_BUCKETS = "SELECT is_new, '{column}' AS feature, coalesce({column}, 'missing') AS bucket FROM sides"
_NUMBER_BUCKETS = """
SELECT is_new, '{column}', CASE WHEN {column} ISNULL OR {column}::TEXT LIKE '%nan' THEN 'none'
                                ELSE least(greatest(floor({column} / 10), 0), 10)::INT::VARCHAR END FROM sides"""
FEATURE_DRIFT = f"""
WITH {WITH_FEATURES}, {WITH_DELIVERED},
sides AS (SELECT false AS is_new, * FROM features UNION ALL SELECT true, * FROM delivered),
counts AS (
  SELECT feature, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
  FROM ({union_per_column(_TEXT_BUCKETS, (*CATEGORICAL_COLUMNS, "name_multiple"))}
        UNION ALL {union_per_column(_NUMBER_BUCKETS, ("age", "fare_rounded"))})
  GROUP BY feature, bucket
),
shares AS (
  SELECT *, (old_rows + 0.5)::DOUBLE / sum(old_rows + 0.5) OVER (PARTITION BY feature) AS old_share,
            (new_rows + 0.5)::DOUBLE / sum(new_rows + 0.5) OVER (PARTITION BY feature) AS new_share
  FROM counts
)
SELECT feature, count(old_rows) AS n_buckets, coalesce(sum(old_rows), 0)::BIGINT AS n_old,
       coalesce(sum(new_rows), 0)::BIGINT AS n_new,
       coalesce(sum((new_share - old_share) * ln(new_share / old_share)), 0) AS psi
FROM (SELECT unnest({[*CATEGORICAL_COLUMNS, "name_multiple", "age", "fare_rounded"]}) AS feature)
LEFT JOIN shares USING (feature) GROUP BY feature"""

_UNSEEN_CATEGORIES_TEMPLATE = """
SELECT '{column}' AS feature, coalesce({column}, 'missing') AS category, count(*) AS n_rows,
       count(*) / (SELECT count(*) FROM delivered) AS row_share
FROM delivered WHERE category NOT IN (SELECT coalesce({column}, 'missing') FROM labelled) GROUP BY category"""
UNSEEN_CATEGORIES = f"WITH {WITH_FEATURES}, {WITH_DELIVERED} {union_per_column(_UNSEEN_CATEGORIES_TEMPLATE, CATEGORICAL_COLUMNS)}"

_LABEL_RATES_TEMPLATE = """
SELECT '{column}' AS feature, coalesce({column}, 'missing') AS category, count(*) AS n_rows,
       sum(survived)::BIGINT AS n_survived, avg(survived) AS survival_rate
FROM labelled GROUP BY category"""
LABEL_RATES = f"WITH {WITH_FEATURES} {union_per_column(_LABEL_RATES_TEMPLATE, (*CATEGORICAL_COLUMNS, 'name_multiple', 'ticket_chars'))}"
