"""A merge-on-read table with one row per key, where upserts write only the changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from purser.sources.warehouse import Warehouse

_CURRENT_ROWS_SQL = """
SELECT * EXCEPT (revision) FROM (
  SELECT * FROM (SELECT * FROM {changes} WHERE revision = 0) AS base
  LEFT ANTI JOIN (SELECT {keys} FROM {changes} WHERE revision > 0) AS changed USING ({keys})
)
UNION ALL
SELECT * EXCEPT (revision, recency) FROM (
  SELECT {keys}, * EXCEPT ({keys}), row_number() OVER (PARTITION BY {keys} ORDER BY revision DESC) AS recency
  FROM {changes} WHERE revision > 0
) WHERE recency = 1
"""


class KeyedTable:
    """Upserts on plain Parquet, using a base snapshot, a short change log and a view that merges them.

    Rows are stored in the warehouse table ``<name>_changes``. If the warehouse has a database, the
    view ``<name>`` is also created. Once ``max_revisions`` revisions accumulate, they are compacted into
    a new base, which bounds both the read cost and the number of rows stored per key.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        max_revisions: int = 16,
    ):
        self.warehouse = warehouse
        self.name = name
        self.keys = list(keys)
        self.max_revisions = max_revisions
        self._changes = f"{name}_changes"

    def exists(self) -> bool:
        return self.warehouse.exists(self._changes)

    def read(self) -> DataFrame:
        changes_df = self.warehouse.read(self._changes)
        if len(self.warehouse.partitions(self._changes)) <= 1:
            return changes_df.drop("revision")
        return self.warehouse.spark.sql(
            self._current_rows("{changes}"), changes=changes_df
        )

    def upsert(self, df: DataFrame) -> DataFrame:
        """Atomically upsert rows and return them as stored. Keys in ``df`` must be unique and non-null."""
        revision = len(self.warehouse.partitions(self._changes))
        if revision > self.max_revisions:
            self.warehouse.overwrite(
                self.read().withColumn("revision", lit(0)), self._changes, ["revision"]
            )
            revision = 1
        value_columns = [column for column in df.columns if column not in self.keys]
        revision_df = df.select(
            *self.keys, *value_columns, lit(revision).alias("revision")
        )
        self.warehouse.replace_partitions(revision_df, self._changes, "revision")
        if database := self.warehouse.database:
            query = self._current_rows(f"{database}.{self._changes}")
            self.warehouse.spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{self.name} AS {query}"
            )
        return (
            self.warehouse.read(self._changes)
            .filter(col("revision") == revision)
            .drop("revision")
        )

    def _current_rows(self, changes_table: str) -> str:
        return _CURRENT_ROWS_SQL.format(
            changes=changes_table, keys=", ".join(self.keys)
        )
