"""Predefined queries that read and write the storage formats using the tables in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tagflow.defaults import LANDING_FILES
from tagflow.operators.flatten import author_columns
from tagflow.sources import json_lines, tables
from tagflow.sources.folder import count_rows_per_file
from tagflow.sources.scratch import materialize, new_scratch_path
from tagflow.sources.zones import scan_landing, write_landing


def archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fetched copy of each archived post, with the author fields flattened into columns."""
    posts_df = tables.raw_posts(spark, data_dir)
    return posts_df.select(
        "id", "created_at", "lang", "full_text", *author_columns(), "fetched_at"
    )


def landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing zone rows from all runs, in the ten-column landing schema."""
    return scan_landing(spark, tables.table_path(data_dir, "landing_posts"))


def relanded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both landing tables to a new folder in the ten-column landing schema and return its contents."""
    landing_path = new_scratch_path(spark, "landing")
    for table_name in ("landing_posts", "landing_keyed"):
        write_landing(
            scan_landing(spark, tables.table_path(data_dir, table_name)),
            landing_path,
            files=None,
        )
    return scan_landing(spark, landing_path)


def scan_json_lines(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the JSON archive's valid lines as typed columns. With `strict`, any invalid line fails the query."""
    posts_df = json_lines.get_valid_posts(
        json_lines.validate_lines(tables.post_lines(spark, data_dir)), strict
    )
    return posts_df.select(
        "line_id", "id", "created_at", "lang", "full_text", *author_columns()
    )


def quarantine_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the JSON archive's invalid lines and return them with their rejection reasons."""
    quarantine_path = new_scratch_path(spark, "quarantine")
    json_lines.write_quarantine(
        json_lines.validate_lines(tables.post_lines(spark, data_dir)), quarantine_path
    )
    return spark.read.parquet(quarantine_path)


def spread_landing_files(
    spark: SparkSession,
    data_dir: str,
    files: int = LANDING_FILES,
    split: date = date(2024, 1, 1),
) -> DataFrame:
    """Append two batches (the runs before `split`, then the rest) and return rows-per-file statistics for each."""
    landing_path = new_scratch_path(spark, "landing")
    write_landing(
        tables.read_landing_between(spark, data_dir, None, split), landing_path, files
    )
    first_batch_files_df = materialize(
        count_rows_per_file(scan_landing(spark, landing_path))
    )
    write_landing(
        tables.read_landing_between(spark, data_dir, split, None), landing_path, files
    )
    return (
        count_rows_per_file(scan_landing(spark, landing_path))
        .join(
            first_batch_files_df.select("file_path", lit(1).alias("batch_no")),
            "file_path",
            "left",
        )
        .groupBy(coalesce("batch_no", lit(2)).alias("batch_no"))
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("file_count"),
            F.min("row_count").alias("smallest_file_rows"),
            F.max("row_count").alias("largest_file_rows"),
        )
    )
