"""Readers and writers for the two Parquet zones: landing (unpartitioned) and delivery (partitioned by hashtag).

Stored column names may be English or Portuguese. Landing can mix files of both kinds. A delivery folder uses
one kind, detected from its partition directories and preserved on write. Readers always return English names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit, raise_error
from pyspark.sql.types import StructType

from tagflow.defaults import LANDING_FILES
from tagflow.schemas import (
    DELIVERY,
    LANDING,
    PORTUGUESE_NAMES,
    build_schema,
    rename_fields,
)
from tagflow.sources.folder import FILE_COLUMN, ParquetFolder, repartition_evenly


class UnknownLayoutError(ValueError):
    """Raised when a folder matches neither the English nor the Portuguese delivery partition layout."""


def scan_landing(
    spark: SparkSession, path: str, schema: StructType = LANDING
) -> DataFrame:
    """Read the landing files of all runs."""
    return coalesce_to_english_columns(
        ParquetFolder(spark, path).read_with_files(build_bilingual_schema(schema))
    ).drop(FILE_COLUMN)


def build_bilingual_schema(schema: StructType) -> StructType:
    """Add the Portuguese landing columns to `schema`, so it can read files with either set of names."""
    return build_schema(schema, rename_fields(LANDING, PORTUGUESE_NAMES))


def coalesce_to_english_columns(df: DataFrame) -> DataFrame:
    """Coalesce each English/Portuguese column pair from `build_bilingual_schema` into the English column.

    `df` must include `FILE_COLUMN`. Every valid landing row has a hashtag, so a null hashtag fails the job: it
    indicates a file with an unknown schema, which would otherwise be read as all nulls.
    """
    coalesced = {name: coalesce(name, PORTUGUESE_NAMES[name]) for name in LANDING.names}
    error_message = concat(
        lit("unknown landing layout: a row has no hashtag in "), FILE_COLUMN
    )
    coalesced["hashtag"] = coalesce(coalesced["hashtag"], raise_error(error_message))
    return df.withColumns(coalesced).drop(*PORTUGUESE_NAMES.values())


def write_landing(df: DataFrame, path: str, files: int | None = LANDING_FILES) -> None:
    """Append rows to the landing zone in `files` evenly sized files, without deduplicating."""
    ParquetFolder(df.sparkSession, path).append(repartition_evenly(df, files))


def get_delivery_folder(spark: SparkSession, path: str) -> ParquetFolder:
    """Return the delivery folder, detecting its column names from its partitions. New folders use English."""
    partition_columns = {
        entry.partition("=")[0] for entry in ParquetFolder(spark, path).entries()
    }
    for stored_names in ({}, PORTUGUESE_NAMES):
        folder = ParquetFolder(spark, path, "hashtag", stored_names)
        if partition_columns <= {folder.stored_name("hashtag")}:
            return folder
    raise UnknownLayoutError(
        f"{path} is not partitioned by hashtag alone: it holds {', '.join(sorted(partition_columns)[:5])}"
    )


def scan_delivery(
    spark: SparkSession, path: str, schema: StructType = DELIVERY
) -> DataFrame:
    """Read the delivery zone. The explicit schema prevents a hashtag such as 007 from being inferred as a number."""
    return get_delivery_folder(spark, path).read(schema)


def write_delivery(
    df: DataFrame, path: str, mode: str = "append", files: int | None = None
) -> None:
    """Append rows to the delivery zone ("append") or replace its entire contents ("overwrite").

    By default each task writes the rows it read, which avoids a shuffle and spreads a skewed hashtag across
    all tasks. Set `files` to fix the number of files per hashtag instead.
    """
    folder = get_delivery_folder(df.sparkSession, path)
    if mode == "append":
        folder.append(repartition_evenly(df, files))
    elif mode == "overwrite":
        folder.replace_all(repartition_evenly(df, files))
    else:
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
