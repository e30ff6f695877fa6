"""Readers for the input tables of the predefined queries. Each is stored as `<name>.parquet` in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagflow.schemas import KEYED_LANDING_BY_RUN, LANDING_BY_RUN, POST_LINE
from tagflow.sources.archive import (
    scan_page_outlines,
    scan_pages,
    scan_posts,
    scan_requests,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of nested posts, with one row per fetched copy."""
    return scan_posts(spark, table_path(data_dir, "raw_posts"))


def post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed lines of a JSON Lines archive."""
    return spark.read.schema(POST_LINE).parquet(table_path(data_dir, "post_lines"))


def search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved search result pages."""
    return scan_pages(spark, table_path(data_dir, "search_pages"))


def read_page_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved search result pages, keeping only the ID of each post."""
    return scan_page_outlines(spark, table_path(data_dir, "search_pages"))


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unvalidated search requests."""
    return scan_requests(spark, table_path(data_dir, "search_requests"))


def landing_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing zone rows with the date of the run that ingested them."""
    return spark.read.schema(LANDING_BY_RUN).parquet(
        table_path(data_dir, "landing_posts")
    )


def read_landing_between(
    spark: SparkSession, data_dir: str, start: date | None, end: date | None
) -> DataFrame:
    """Read the ten landing columns for run dates in [`start`, `end`). None leaves that side unbounded."""
    df = landing_posts(spark, data_dir)
    if start is not None:
        df = df.filter(col("run_date") >= start)
    if end is not None:
        df = df.filter(col("run_date") < end)
    return df.drop("run_date")


def landing_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing zone rows stored in the wider schema that includes the post ID."""
    return spark.read.schema(KEYED_LANDING_BY_RUN).parquet(
        table_path(data_dir, "landing_keyed")
    )
