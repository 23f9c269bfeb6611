"""Managed catalog tables, bucketed by a shared join key to avoid shuffles in joins."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from purser.operators.skew import fits_in_one_task, hot_values, null_safe_isin
from purser.sources.folders import Folder
from purser.sources.warehouse import validate_name


@dataclass(frozen=True)
class BucketedTables:
    """A database whose tables are all bucketed and sorted by ``key``, with ``n_buckets`` buckets each.

    A join runs one task per bucket, so aim for a few hundred megabytes per bucket. ``location`` is only used when
    creating the database. Bucketing metadata is stored only in the catalog, so other applications need a
    persistent metastore to see it.

    Readers query a view over ``<name>__a`` or ``<name>__b``. An overwrite writes to the inactive table and then
    switches the view, so a failed job leaves the old data intact and a table can be rebuilt from itself.
    """

    spark: SparkSession
    database: str
    key: str
    n_buckets: int
    location: str | None = None

    def qualified(self, name: str) -> str:
        return f"{validate_name(self.database)}.{validate_name(name)}"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def overwrite(self, df: DataFrame, name: str) -> None:
        """Create or replace a table, with one shuffle and one file per bucket.

        Rows with hot keys bypass the shuffle to avoid skew. Each task holding such rows writes them to an extra file.
        """
        key_col = df[self.key]
        is_hot_key = null_safe_isin(
            key_col, [] if fits_in_one_task(df) else hot_values(df, key_col)
        )
        repartitioned_df = df.filter(~is_hot_key).repartition(self.n_buckets, key_col)
        self.overwrite_as_placed(repartitioned_df.union(df.filter(is_hot_key)), name)

    def overwrite_as_placed(self, df: DataFrame, name: str) -> None:
        """Overwrite a table without a shuffle, for data already bucketed like the other tables in this database."""
        location_uri = self.location and Folder(
            self.spark, self.location
        ).uri().replace("'", r"\'")
        location_clause = f"LOCATION '{location_uri}'" if location_uri else ""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {validate_name(self.database)} {location_clause}"
        )
        writer = (
            df.write.format("parquet")
            .bucketBy(self.n_buckets, self.key)
            .sortBy(self.key)
        )
        view = self.qualified(name).lower()
        view_exists = self.spark.catalog.tableExists(view)
        is_a_active = (
            view_exists
            and f"{view}__a" in self.spark.sql(f"SHOW CREATE TABLE {view}").first()[0]
        )
        inactive_table = f"{view}__b" if is_a_active else f"{view}__a"
        writer.mode("overwrite").saveAsTable(inactive_table)
        self.spark.sql(
            f"{'ALTER' if view_exists else 'CREATE'} VIEW {view} AS SELECT * FROM {inactive_table}"
        )
