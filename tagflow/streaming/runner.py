"""Shared streaming helpers: file sources, named micro-batches, upsert sinks and query execution."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tagflow.schemas import LANDING
from tagflow.sources.folder import FILE_COLUMN
from tagflow.sources.keyed_table import KeyedTable
from tagflow.sources.scratch import scratch_scope
from tagflow.sources.zones import coalesce_to_english_columns, build_bilingual_schema

FILES_PER_BATCH = 10_000

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def watch_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files at or below `path` as a stream. A large backlog is split across several batches."""
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
    )
    return reader.schema(schema).parquet(path)


def watch_landing(
    spark: SparkSession, path: str, schema: StructType = LANDING
) -> DataFrame:
    """Read a landing folder as a stream, with the same column handling as `zones.scan_landing`."""
    df = watch_folder(spark, path, build_bilingual_schema(schema))
    return coalesce_to_english_columns(
        df.selectExpr("*", f"_metadata.file_path AS {FILE_COLUMN}")
    ).drop(FILE_COLUMN)


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, str], None], checkpoint: str
) -> DataStreamWriter:
    """Return a writer that calls `handler` with each batch and a unique name that is stable across replays."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            handler(batch, f"{query_id}-{batch_id}")

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def upsert_each_batch(
    stream: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    merge_expr: Column | None = None,
) -> DataStreamWriter:
    """Return a writer that upserts each batch into `table`. For aggregations, only updated groups are upserted."""
    writer = for_each_batch(
        stream, lambda batch, name: table.upsert(batch, merge_expr, name), checkpoint
    )
    return writer.outputMode("update")


def run_streams(*writers: DataStreamWriter, every: str | None = None) -> None:
    """Run streams concurrently until the available data is processed, or indefinitely at trigger interval `every`.

    If one query fails, the others are stopped and its error is raised.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    active_queries = []
    try:
        for writer in writers:
            active_queries.append(writer.trigger(**trigger).start())
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
