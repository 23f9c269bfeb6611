"""DuckDB SQL equivalents of the ``preprocessing`` queries."""

from purser.queries.features_sql import (
    CATEGORICAL_COLUMNS,
    WITH_DELIVERED,
    WITH_FEATURES,
    union_per_column,
)

_MODE_TEMPLATE = "(SELECT {0} FROM labelled WHERE {0}::TEXT NOT LIKE '%nan' GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1)"
_CATEGORIES_TEMPLATE = """
SELECT {position} AS position, '{column}' AS feature, coalesce({column}, 'missing') AS category, count(*) AS n_rows
FROM labelled GROUP BY category"""
_WITH_FITTED = f"""
{WITH_FEATURES},
fills AS (SELECT {_MODE_TEMPLATE.format("age")} AS age_fill, {_MODE_TEMPLATE.format("fare_rounded")} AS fare_fill),
vocabulary AS (
  SELECT feature, category, (row_number() OVER (ORDER BY position, category) - 1)::INT AS slot, n_rows
  FROM ({union_per_column(_CATEGORIES_TEMPLATE, CATEGORICAL_COLUMNS)})
)"""


def _feature_vectors_sql(relation: str) -> str:
    slot_lookups = ", ".join(
        f"(SELECT slot FROM vocabulary WHERE feature = '{name}' AND category = coalesce({name}, 'missing'))"
        for name in CATEGORICAL_COLUMNS
    )
    return f"""
    SELECT passenger_id, (width + 3)::INT AS n_slots,
           (hot || [width + i - 1 FOR i IN [1, 2, 3] IF numbers[i] <> 0])::INT[] AS slot_indices,
           [1::DOUBLE FOR slot IN hot] || [number FOR number IN numbers IF number <> 0] AS slot_values,
           (8 - len(hot))::INT AS n_unseen
    FROM (
      SELECT passenger_id, [slot FOR slot IN slots IF slot NOTNULL] AS hot, numbers, width
      FROM (
        SELECT passenger_id, [{slot_lookups}] AS slots, (SELECT count(*) FROM vocabulary) AS width,
               [coalesce(age, age_fill, 0),
                coalesce(if(fare_rounded::TEXT LIKE '%nan', NULL, fare_rounded), fare_fill, 0),
                coalesce(name_multiple::DOUBLE, 0)] AS numbers
        FROM {relation}, fills))"""


IMPUTED_CATEGORIES = f"""
WITH {WITH_FEATURES}
SELECT passenger_id, {", ".join(f"coalesce({name}, 'missing') AS {name}" for name in CATEGORICAL_COLUMNS)},
       coalesce(name_multiple::DOUBLE, 0) AS name_multiple
FROM features"""

IMPUTED_NUMBERS = f"""
WITH {_WITH_FITTED}
SELECT passenger_id, coalesce(f.age, age_fill) AS age,
       coalesce(if(f.fare_rounded::TEXT LIKE '%nan', NULL, f.fare_rounded), fare_fill) AS fare_rounded,
       f.age ISNULL AS age_missing, f.fare_rounded ISNULL OR f.fare_rounded::TEXT LIKE '%nan' AS fare_missing
FROM features f, fills"""

VOCABULARY = f"WITH {_WITH_FITTED} FROM vocabulary"
FEATURE_VECTORS = f"WITH {_WITH_FITTED} SELECT * EXCLUDE (n_unseen) FROM ({_feature_vectors_sql('features')})"
DELIVERED_VECTORS = (
    f"WITH {_WITH_FITTED}, {WITH_DELIVERED} {_feature_vectors_sql('delivered')}"
)
