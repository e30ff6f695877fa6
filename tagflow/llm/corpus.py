"""Corpus table loaders and column expressions shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    struct,
    transform,
    translate,
    when,
)

from tagflow.sources.tables import table_path


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `documents` table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `labels` table: `quality` and `toxic` (each 0 or 1) for a subset of `doc_id` values."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `pages` table of raw web pages: `page_id`, `url` and `html`."""
    return spark.read.parquet(table_path(data_dir, "pages"))


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(col_name: str = "text") -> Column:
    """Cast the column to string, replacing nulls with empty strings."""
    return coalesce(col(col_name).cast("string"), lit(""))


def valid_utf8_text(col_name: str = "text") -> Column:
    """Like `text_or_empty`, but replace invalid UTF-8 bytes with U+FFFD so that Python can decode the text."""
    return make_valid_utf8(text_or_empty(col_name))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged. Uses `lower` as a fast path for ASCII-only text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def row_as_struct() -> Column:
    """Wrap all columns in a `row` struct to avoid name collisions with temporary columns. `row.*` restores them."""
    return struct("*").alias("row")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]


def require_positive(**settings: int) -> None:
    for name, value in settings.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")
