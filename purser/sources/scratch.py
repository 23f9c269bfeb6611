"""Shared scratch storage for intermediate results that must survive executor loss."""

import atexit
import re
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import Context, ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from purser.session import session_settings
from purser.sources.folders import TemporaryFolder

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_scope_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="purser-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession) -> str:
    """Create a folder in the checkpoint directory that is deleted when the enclosing scope or the application exits."""
    path = f"{shared_folder(spark).rstrip('/')}/purser-{uuid4().hex}"
    folder = TemporaryFolder(spark, path)
    if (scope := _scope_folders.get()) is not None:
        scope.append(folder)
    return path


def create_app_scoped_folder(spark: SparkSession) -> str:
    """Create a scratch folder that is kept until the application exits, even when called inside a scratch scope."""
    return Context().run(scratch_folder, spark)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit, so that long-running streams do not leak storage."""
    created_folders: list[TemporaryFolder] = []
    token = _scope_folders.set(created_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet in shared scratch storage and read it back.

    Downstream steps see the same result on every read, survive executor loss without recomputing
    it, and are planned with accurate size statistics.
    """
    return _read_materialized(df, scratch_folder(df.sparkSession))


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and clean up its intermediate data.

    Each step's shuffle files are deleted once its output is written, so only one step's are on disk at a time.
    """
    folder = scratch_folder(spark)
    with scratch_scope(), session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        return _read_materialized(build_df(), folder)


def _read_materialized(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage, truncating its lineage and preserving its partitioning."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
