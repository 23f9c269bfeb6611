"""Named tables whose writes can be stopped at any moment and simply run again."""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from purser.sources.datasets import create_file_stream_reader
from purser.sources.folders import Folder
from purser.sources.scratch import scratch_folder

COMMIT_COLUMN = "commit_id"
_GENERATION_MARKER_PATTERN = re.compile(r"_generation-(\d+)\.json")
_MANAGED_VIEW_COMMENT = "The current rows of a warehouse table with revisions"
_CURRENT_ROWS_SQL = """
SELECT {columns} FROM {base} AS old LEFT ANTI JOIN {revised} AS new ON old.`{key}` = new.`{key}`
UNION ALL
SELECT {columns} FROM {revised} AS new
LEFT SEMI JOIN (SELECT `{key}` AS _key, max(_revision) AS _last FROM {revised} GROUP BY 1) AS latest
ON `{key}` = _key AND _revision = _last
"""


@dataclass(frozen=True)
class _TableLayout:
    generation: int
    location: str
    schema: StructType
    partition_by: tuple[str, ...]


class Warehouse:
    """Plain Parquet (or ORC) tables under one folder, with one writer per table at a time.

    A table has two subfolders, ``blue`` and ``green``. An overwrite fills the idle one and only
    then publishes a marker that makes it current, so a failed job leaves the old table whole and
    a job may read the table it replaces. With a ``database``, each table is also kept registered
    in Spark's catalog, where ``spark.table`` and SQL clients find it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.database = database and validate_name(database)
        self.file_format = file_format

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """An empty warehouse that lasts as long as the application."""
        return cls(spark, scratch_folder(spark))

    def folder_of(self, name: str) -> str:
        return f"{self.root}/{validate_name(name)}"

    def exists(self, name: str) -> bool:
        return self._layout(name) is not None

    def read(self, name: str) -> DataFrame:
        """The table as it is now. A name that is not held here is looked up in the catalog."""
        layout = self._layout(name) if name.isidentifier() else None
        if layout is None:
            return self.spark.table(name)
        base = self.spark.read.load(layout.location, self.file_format, layout.schema)
        key, folder, n_revisions = self._revisions(layout)
        if not n_revisions:
            return base
        revised = self.spark.read.load(folder, self.file_format, layout.schema)
        return self.spark.sql(
            _current_rows(layout, key, "{base}", "{revised}"),
            base=base,
            revised=revised,
        )

    def stream(self, name: str) -> DataFrame:
        """The commits of a table that is only ever appended to, present and future, as a stream."""
        layout = self._layout(name)
        if layout is None:
            raise LookupError(f"The warehouse has no table {name} to follow")
        reader = (
            create_file_stream_reader(self.spark)
            .format(self.file_format)
            .schema(layout.schema)
        )
        return reader.load(layout.location).drop(COMMIT_COLUMN)

    def overwrite(
        self, rows: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Create or replace the table, all or nothing."""
        current = self._layout(name)
        generation = current.generation + 1 if current else 1
        writer = (
            rows.write.format(self.file_format)
            .partitionBy(*partition_by)
            .mode("overwrite")
        )
        writer.option("partitionOverwriteMode", "static").save(
            self._location(name, generation)
        )
        marker = {"schema": rows.schema.jsonValue(), "partition_by": list(partition_by)}
        Folder(self.spark, self.folder_of(name)).publish_text(
            f"_generation-{generation}.json", json.dumps(marker)
        )
        self._register(name, moved=True)

    def revise(
        self,
        rows: DataFrame,
        name: str,
        key: str,
        max_share: float = 0.5,
        max_revisions: int = 64,
    ) -> None:
        """Let these rows replace all that have their keys, all or nothing. No key is null, and one column is always it.

        Only the rows are written, as a revision that readers prefer. Once the revisions are too many, or have more
        than ``max_share`` of the table's rows, they are folded into it; each row thus pays for a few rewritten ones.
        """
        layout = self._layout(name)
        if layout is None:
            self.overwrite(rows, name)
            return
        known_key, _, n_revisions = self._revisions(layout)
        if (
            layout.partition_by
            or known_key not in (None, key)
            or _get_column_types(rows.schema) != _get_column_types(layout.schema)
        ):
            raise ValueError(
                f"Table {name} cannot be revised by {key} with rows of {rows.schema.simpleString()}"
            )
        folder = f"{layout.location}/_revisions/{validate_name(key)}"
        writer = rows.withColumn("_revision", lit(n_revisions + 1)).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(folder, self.file_format, "overwrite", "_revision")
        n_revised, n_base = (
            self.spark.read.load(path, self.file_format, layout.schema).count()
            for path in (folder, layout.location)
        )
        if n_revisions >= max_revisions or n_revised > max_share * n_base:
            self.overwrite(self.read(name), name)
        else:
            self._register(name, moved=True)

    def replace_partitions(self, rows: DataFrame, name: str, column: str) -> None:
        """Replace the partitions that the rows fall into, each by one rename, and keep all others."""
        self._write_partitions(rows, name, column, "overwrite")

    def empty_partition(self, name: str, value: str) -> None:
        """Replace one of the ``partitions`` by no rows, which ``replace_partitions`` has no way to say."""
        layout = self._layout(name)
        (column,) = layout.partition_by
        nothing = self.read(name).drop(column).limit(0)
        nothing.write.format(self.file_format).mode("overwrite").save(
            f"{layout.location}/{column}={value}"
        )
        self._register(name, moved=False)

    def add_to_partitions(self, rows: DataFrame, name: str, column: str) -> None:
        """Add rows to their partitions. The caller must leave out what an earlier attempt added."""
        self._write_partitions(rows, name, column, "append")

    def partitions(self, name: str) -> list[str]:
        """The values of the table's partition column, as its folders spell them."""
        layout = self._layout(name)
        entries = Folder(self.spark, layout.location).names() if layout else []
        return [entry.split("=", 1)[1] for entry in entries if "=" in entry]

    def append(self, rows: DataFrame, name: str, key: str | None = None) -> None:
        """Append the rows as one commit, all or nothing. A second append under a key does nothing."""
        if key is None or not self.has_commit(name, key):
            commit = uuid4().hex if key is None else commit_id(key)
            self.replace_partitions(
                rows.withColumn(COMMIT_COLUMN, lit(commit)), name, COMMIT_COLUMN
            )

    def has_commit(self, name: str, key: str) -> bool:
        return commit_id(key) in self.partitions(name)

    def read_commit(self, name: str, key: str) -> DataFrame:
        """The rows that were appended under a key."""
        return (
            self.read(name)
            .filter(col(COMMIT_COLUMN) == commit_id(key))
            .drop(COMMIT_COLUMN)
        )

    def _write_partitions(
        self, rows: DataFrame, name: str, column: str, mode: str
    ) -> None:
        layout = self._layout(name)
        if layout is None:
            self.overwrite(rows, name, [column])
            return
        if layout.partition_by != (column,) or _get_column_types(
            rows.schema
        ) != _get_column_types(layout.schema):
            raise ValueError(
                f"Table {name} holds {layout.schema.simpleString()} partitioned by {list(layout.partition_by)}; "
                f"got {rows.schema.simpleString()} partitioned by {column}"
            )
        writer = rows.write.format(self.file_format).partitionBy(column).mode(mode)
        writer.option("partitionOverwriteMode", "dynamic").save(layout.location)
        self._register(name, moved=False)

    def _location(self, name: str, generation: int) -> str:
        return f"{self.folder_of(name)}/{'blue' if generation % 2 else 'green'}"

    def _layout(self, name: str) -> _TableLayout | None:
        folder = Folder(self.spark, self.folder_of(name))
        generation = max(
            (
                int(found[1])
                for found in map(_GENERATION_MARKER_PATTERN.fullmatch, folder.names())
                if found
            ),
            default=0,
        )
        if not generation:
            return None
        marker = json.loads(folder.read_text(f"_generation-{generation}.json"))
        schema = StructType.fromJson(marker["schema"])
        return _TableLayout(
            generation,
            self._location(name, generation),
            schema,
            tuple(marker["partition_by"]),
        )

    def _revisions(self, layout: _TableLayout) -> tuple[str | None, str, int]:
        """The key column of a table's revisions, their folder and their number."""
        key = min(
            Folder(self.spark, f"{layout.location}/_revisions").names(), default=None
        )
        folder = f"{layout.location}/_revisions/{key}"
        return (
            key,
            folder,
            (
                sum("=" in entry for entry in Folder(self.spark, folder).names())
                if key
                else 0
            ),
        )

    def _register(self, name: str, moved: bool) -> None:
        if not self.database:
            return
        catalog = self.spark.catalog
        table = f"{self.database}.{name}"
        layout = self._layout(name)
        known = catalog.getTable(table) if catalog.tableExists(table) else None
        if (
            known
            and known.tableType != "EXTERNAL"
            and known.description != _MANAGED_VIEW_COMMENT
        ):
            raise ValueError(
                f"The catalog manages a table or view {table} of its own; choose another name"
            )
        if moved or not known:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
            if known:
                self.spark.sql(
                    f"DROP {'VIEW' if known.tableType == 'VIEW' else 'TABLE'} {table}"
                )
            self.spark.sql(self._definition(table, layout))
        if layout.partition_by:
            catalog.recoverPartitions(table)
        catalog.refreshTable(table)

    def _definition(self, table: str, layout: _TableLayout) -> str:
        key, folder, n_revisions = self._revisions(layout)
        if n_revisions:
            files = (
                f"{self.file_format}.`{Folder(self.spark, path).uri()}`"
                for path in (layout.location, folder)
            )
            return f"CREATE VIEW {table} COMMENT '{_MANAGED_VIEW_COMMENT}' AS {_current_rows(layout, key, *files)}"
        columns = ", ".join(
            f"`{column}` {kind}"
            for column, kind in _get_column_types(layout.schema).items()
        )
        partitioning = (
            f"PARTITIONED BY ({', '.join(layout.partition_by)})"
            if layout.partition_by
            else ""
        )
        location = Folder(self.spark, layout.location).uri().replace("'", r"\'")
        return f"CREATE TABLE {table} ({columns}) USING {self.file_format} {partitioning} LOCATION '{location}'"


def _current_rows(layout: _TableLayout, key: str, base: str, revised: str) -> str:
    columns = ", ".join(f"`{column}`" for column in layout.schema.names)
    return _CURRENT_ROWS_SQL.format(
        columns=columns, key=key, base=base, revised=revised
    )


def commit_id(key: str) -> str:
    """The value of ``commit_id`` on the rows appended under a key."""
    return sha256(key.encode()).hexdigest()[:32]


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


def validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(
            f"A table or database name is a letter followed by letters, digits and '_'; got {name!r}"
        )
    return name
