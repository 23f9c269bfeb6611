"""The model registry: runs, metrics, saved models, versions and stage events as append-only tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from purser.schemas import TABLE_SCHEMAS
from purser.sources.datasets import Dataset, create_small_df
from purser.sources.warehouse import Warehouse


class Registry:
    """Registry tables stored in a warehouse, optionally unioned with a historical snapshot.

    The snapshot is read in place and never modified. Appended rows may have more columns than the
    snapshot, and include the ``commit_id`` of the append that wrote them.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        snapshot: Dataset | None = None,
        model_names: Sequence[str] | None = None,
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.snapshot = snapshot
        self.model_names = model_names

    def only(self, model_names: Sequence[str]) -> "Registry":
        """Return a view of the registry restricted to the given models, with the filter pushed down to the scan."""
        return Registry(self.warehouse, self.snapshot, model_names)

    def __getitem__(self, table: str) -> DataFrame:
        """Return the table's current rows. Later appends are not visible in the result."""
        dfs = []
        if self.snapshot is not None and table in self.snapshot:
            dfs.append(self.snapshot[table])
        if self.warehouse.exists(table):
            dfs.append(self.warehouse.read(table))
        if not dfs:
            return create_small_df(self.spark, [], TABLE_SCHEMAS[table])
        combined_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )
        if self.model_names is not None and "model_name" in combined_df.columns:
            return combined_df.filter(
                combined_df["model_name"].isin(list(self.model_names))
            )
        return combined_df

    def append(self, table: str, df: DataFrame, key: str | None = None) -> None:
        """Atomically append rows, using ``key`` as an optional idempotency key."""
        self.warehouse.append(df, table, key)

    def has_commit(self, table: str, key: str) -> bool:
        return self.warehouse.has_commit(table, key)

    def read_commit(self, table: str, key: str) -> DataFrame:
        return self.warehouse.read_commit(table, key)
