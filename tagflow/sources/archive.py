"""Readers for the nested post archive, saved search result pages and search requests."""

from pyspark.sql import DataFrame, SparkSession

from tagflow.schemas import PAGE_OUTLINE, RAW_POST, SEARCH_PAGE, SEARCH_REQUEST


def scan_posts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read an archive of nested posts with an explicit schema.

    With `fmt="json"`, a malformed line fails the job; use `json_lines` to quarantine such lines.
    """
    return spark.read.schema(RAW_POST).option("mode", "FAILFAST").format(fmt).load(path)


def scan_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read saved result pages, each with its array of nested posts."""
    return spark.read.schema(SEARCH_PAGE).parquet(path)


def scan_page_outlines(spark: SparkSession, path: str) -> DataFrame:
    """Read saved result pages with only the ids of their posts.

    Spark cannot prune nested fields when array elements are checked for null, so a narrower read schema is needed.
    """
    return spark.read.schema(PAGE_OUTLINE).parquet(path)


def scan_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read unvalidated search requests, each with a keyword and a lower bound."""
    return spark.read.schema(SEARCH_REQUEST).parquet(path)
