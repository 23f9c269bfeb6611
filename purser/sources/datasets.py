"""Directories of Parquet tables, read with explicit schemas."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from purser.schemas import TABLE_SCHEMAS
from purser.sources.folders import Folder

_MAX_BYTES_PER_BATCH = 64 * 2**30


class Dataset:
    """A read-only directory in which each table is a file or subdirectory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __contains__(self, table: str) -> bool:
        return Folder(self.spark, f"{self.folder}/{table}.parquet").exists()

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        reader = create_file_stream_reader(self.spark, files_per_batch).schema(
            TABLE_SCHEMAS[table]
        )
        # The file source treats a plain path as a directory; a glob pattern matches either a file or a directory.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, in micro-batches small enough to retry after a failure.

    By default, Spark would skip files more than a week old and process the entire backlog in one batch.
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _MAX_BYTES_PER_BATCH}
    )
    return spark.readStream.options(maxFileAge="36500d", **rate_limit)


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, using Arrow so that no Python worker is needed."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
