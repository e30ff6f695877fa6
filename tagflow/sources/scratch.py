"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tagflow.sources.paths import StoragePath

_APPLICATION_FOLDER = f"tagflow-{uuid4().hex}"
_creation_lock = Lock()
_scope: ContextVar[StoragePath | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, removed when the application or `scratch_scope` exits."""
    return f"{_scope.get() or _get_application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch tables created in a block on exit, so they do not accumulate in long-running jobs."""
    with StoragePath(
        spark, new_scratch_path(spark, "scope")
    ).temporary_folder() as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once, write it to a scratch table and return that table.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the table also gives
    downstream steps column pruning and accurate size statistics for choosing join strategies.
    """
    return _write_table(df, new_scratch_path(df.sparkSession, "table"))


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, tuple]:
    """Materialize `df` and return the table along with aggregate metrics observed during the write."""
    return write_with_metrics(
        df, new_scratch_path(df.sparkSession, "table"), *aggregates
    )


def write_with_metrics(
    df: DataFrame, path: str, *aggregates: Column
) -> tuple[DataFrame, tuple]:
    """Like `materialize_with_metrics`, but write to a new folder at `path`."""
    observation = Observation()
    metrics = [
        aggregate.alias(f"measure_{index}")
        for index, aggregate in enumerate(aggregates)
    ]
    materialized_df = _write_table(df.observe(observation, *metrics), path)
    return materialized_df, tuple(observation.get.values())


def get_table_size_bytes(df: DataFrame) -> int:
    """Return the total file size of a materialized table in bytes."""
    folders = {unquote(file.rpartition("/")[0]) for file in df.inputFiles()}
    if not folders:
        raise ValueError("only a materialized table has a measured size")
    return sum(StoragePath(df.sparkSession, folder).size() for folder in folders)


def _write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> StoragePath:
    folder = StoragePath(spark, _get_shared_root(spark)) / _APPLICATION_FOLDER
    with _creation_lock:
        if not folder.exists():
            folder.make_folder_until_exit()
    return folder


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"
