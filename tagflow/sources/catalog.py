"""Publish the delivery zone to the session catalog and query it with SQL. No data is copied."""

import re
from collections.abc import Iterable, Mapping
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_replace,
    substring_index,
    url_decode,
)
from pyspark.sql.types import DataType, StructField, StructType

from tagflow.schemas import DELIVERY, ENGLISH_NAMES, PORTUGUESE_NAMES, rename_fields
from tagflow.sources.paths import NULL_PARTITION, StoragePath
from tagflow.sources.published import quoted, get_table_location
from tagflow.sources.scratch import new_scratch_path
from tagflow.sources.zones import UnknownLayoutError, get_delivery_folder


class SchemaConflictError(ValueError):
    """Raised when a table's files have conflicting data types for a column."""


def publish(spark: SparkSession, table: str, delivery: str) -> None:
    """Create or update `table` to reflect the current contents of the delivery folder. Idempotent."""
    get_delivery_folder(spark, delivery).recover()
    if not spark.catalog.tableExists(quoted(table)):
        register_table(spark, table, delivery)
    elif (
        get_table_location(spark, table).qualified()
        != StoragePath(spark, delivery).qualified()
    ):
        raise ValueError(
            f"table {table} already exists over another folder than {delivery}"
        )
    else:
        inherit_table_schema(spark, table)
        get_delivery_folder(spark, delivery).tables.record(table)
        sync_partitions(spark, table)


def ensure_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, at `location` or by default in the session's warehouse."""
    statement = f"CREATE DATABASE IF NOT EXISTS {quoted(name)}"
    if location is None:
        spark.sql(statement)
    else:
        spark.sql(f"{statement} LOCATION :location", {"location": location})


def create_scratch_table_name(spark: SparkSession) -> str:
    """Create a database in a scratch folder and return a qualified name for a scratch table in it."""
    database = f"tagflow_{uuid4().hex}"
    ensure_database(spark, database, new_scratch_path(spark, "database"))
    return f"{database}.delivery"


def register_table(spark: SparkSession, table: str, path: str) -> None:
    """Create an external table over a delivery folder, inferring the schema from its files."""
    schema = infer_stored_schema(spark, path)
    database, _, _ = table.rpartition(".")
    if database:
        ensure_database(spark, database)
    get_delivery_folder(spark, path).tables.record(table)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted(table)} ({_fields_to_ddl(schema)}) "
        f"USING parquet PARTITIONED BY ({schema.names[-1]}) LOCATION :location",
        {"location": StoragePath(spark, path).qualified()},
    )
    sync_partitions(spark, table)


def sync_partitions(spark: SparkSession, table: str) -> None:
    """Add new hashtag partitions, drop stale ones, and refresh the table to pick up new files."""
    spark.sql(f"REPAIR TABLE {quoted(table)} SYNC PARTITIONS")
    spark.catalog.refreshTable(quoted(table))


def inherit_table_schema(spark: SparkSession, table: str) -> None:
    """Evolve the table schema by adding columns found in newer files. They read as null from older files."""
    table_schema = spark.table(quoted(table)).schema
    stored_schema = infer_stored_schema(spark, str(get_table_location(spark, table)))
    _check_type_conflicts([*table_schema, *stored_schema])
    existing_names = {name.lower() for name in table_schema.names}
    new_fields = [
        field for field in stored_schema if field.name.lower() not in existing_names
    ]
    if new_fields:
        spark.sql(
            f"ALTER TABLE {quoted(table)} ADD COLUMNS ({_fields_to_ddl(new_fields)})"
        )


def list_hashtag_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Return the hashtag partition values registered in the catalog for a table."""
    escaped = regexp_replace(substring_index("partition", "=", -1), r"\+", "%2B")
    hashtag = nullif(url_decode(escaped), lit(NULL_PARTITION))
    return spark.sql(f"SHOW PARTITIONS {quoted(table)}").select(
        hashtag.alias("hashtag")
    )


def read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all Parquet files under a path, merging their schemas by column name."""
    try:
        return spark.read.options(mergeSchema=True, recursiveFileLookup=True).parquet(
            path
        )
    except (Py4JJavaError, PySparkException) as error:
        # Spark's error lists the two incompatible schemas but does not identify the conflicting column.
        schema_ddls = re.findall(r'^"(STRUCT<.*>)"', str(error), flags=re.MULTILINE)
        _check_type_conflicts(
            field for ddl in schema_ddls for field in StructType.fromDDL(ddl)
        )
        raise


def infer_stored_schema(spark: SparkSession, path: str) -> StructType:
    """Infer a delivery folder's schema, with the partition column last. Return `DELIVERY` for an empty folder.

    The files must contain the delivery columns, named only in the language used by the partition directories.
    """
    folder = get_delivery_folder(spark, path)
    *expected_fields, partition_field = rename_fields(DELIVERY, folder.stored_names)
    if folder.is_empty():
        return DELIVERY
    data_fields = [
        field
        for field in read_with_merged_schema(spark, path).schema
        if field.name != partition_field.name
    ]
    recognized_names = {field.name for field in data_fields} & {
        *PORTUGUESE_NAMES,
        *ENGLISH_NAMES,
    }
    if mismatched := recognized_names ^ {field.name for field in expected_fields}:
        raise UnknownLayoutError(
            f"in {path}, these columns are missing or out of place: {', '.join(sorted(mismatched))}"
        )
    return StructType([*data_fields, partition_field])


def infer_delivery_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the schema with the English column names that `zones.get_delivery_folder` uses for reads and writes."""
    return rename_fields(infer_stored_schema(spark, path), ENGLISH_NAMES)


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """Read a published table, renaming any Portuguese columns to English."""
    return spark.table(quoted(table)).withColumnsRenamed(ENGLISH_NAMES)


def publish_portuguese_view(spark: SparkSession, view: str, table: str) -> None:
    """Create a compatibility view over a published table for queries that use the Portuguese column names."""
    columns = ", ".join(
        f"{name} AS {PORTUGUESE_NAMES[name]}" for name in DELIVERY.names
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {quoted(view)} AS SELECT {columns} FROM {quoted(table)}"
    )


def run_catalog_sql(
    spark: SparkSession, sql: str, args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run SQL on the published tables. `args` are bound to `:name` parameters, never interpolated."""
    return spark.sql(sql, dict(args or {}))


def export_sql(
    spark: SparkSession, sql: str, args: Mapping[str, Any] | None, output_dir: str
) -> str:
    """Write a query's result as Parquet to a new folder under `output_dir` and return its path."""
    path = f"{output_dir.rstrip('/')}/{uuid4().hex}"
    run_catalog_sql(spark, sql, args).write.parquet(path)
    return path


def _check_type_conflicts(fields: Iterable[StructField]) -> None:
    types_by_name: dict[str, DataType] = {}
    for field in fields:
        expected_type = types_by_name.setdefault(field.name.lower(), field.dataType)
        if expected_type != field.dataType:
            conflicting_types = (
                f"{expected_type.simpleString()} and {field.dataType.simpleString()}"
            )
            raise SchemaConflictError(
                f"column {field.name} is stored both as {conflicting_types}"
            )


def _fields_to_ddl(fields: Iterable[StructField]) -> str:
    return StructType(
        [StructField(field.name, field.dataType) for field in fields]
    ).toDDL()
