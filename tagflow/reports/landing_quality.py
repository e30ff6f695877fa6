"""Data quality checks on the landing data of each run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    octet_length,
    raise_error,
    stack,
    trim,
    when,
)
from pyspark.sql.types import IntegralType, StructField

from tagflow.functions.text import fingerprint
from tagflow.schemas import FLAT_POST

_FINGERPRINT_BYTES = 32


def landing_repeat_audit(landed: DataFrame) -> DataFrame:
    """Count new rows, duplicates within the run and likely duplicates of earlier runs, per run and hashtag.

    Landing has no post ID, so duplicates are matched on hashtag, author, date and text. Every row needs a
    `run_date`, which monthly runs and backfills set; a null value fails the job.
    """
    run_date = coalesce(
        "run_date",
        raise_error("a landed row has no run_date, so its run cannot be audited"),
    )
    dedup_keys = ["hashtag", "user_id", "created_date", "text_key"]
    is_first_run = col("run_date") == col("first_run")
    row_count = col("count")
    return (
        landed.withColumns({"text_key": fingerprint("post_text"), "run_date": run_date})
        .groupBy(*dedup_keys, "run_date")
        .count()
        .withColumn(
            "first_run", F.min("run_date").over(Window.partitionBy(*dedup_keys))
        )
        .groupBy("run_date", "hashtag")
        .agg(
            F.sum(row_count).alias("row_count"),
            count_if(is_first_run).alias("new_rows"),
            F.sum(when(is_first_run, row_count - 1).otherwise(0)).alias(
                "same_run_repeats"
            ),
            F.sum(when(is_first_run, 0).otherwise(row_count)).alias("seen_before_rows"),
        )
    )


def landing_column_profile(landed: DataFrame) -> DataFrame:
    """Compute exact null, blank, negative and distinct value counts per run and landing column."""
    text, number = col("text"), col("number")
    is_null = text.isNull() & number.isNull()
    is_blank = trim(text) == ""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    unpivot_expr = stack(
        lit(len(FLAT_POST)),
        *(expr for field in FLAT_POST for expr in _unpivot_field(field))
    )
    return (
        landed.select("run_date", unpivot_expr.alias("column_name", "text", "number"))
        .groupBy(
            "run_date",
            "column_name",
            "number",
            _fingerprint_if_long(text).alias("text"),
            is_blank.alias("is_blank"),
        )
        .count()
        .groupBy("run_date", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(is_null).alias("null_count"),
            count_rows_where(col("is_blank")).alias("blank_count"),
            count_rows_where(number < 0).alias("negative_count"),
            count_if(~is_null).alias("distinct_count"),
        )
    )


def _fingerprint_if_long(text: Column) -> Column:
    """Return the text's fingerprint or its raw bytes, whichever is shorter, to reduce shuffle size."""
    return when(octet_length(text) < _FINGERPRINT_BYTES, text.cast("binary")).otherwise(
        fingerprint(text)
    )


def _unpivot_field(field: StructField) -> list[Column]:
    """Return a field's name, text value and numeric value, with null for the value that does not apply."""
    value, null_lit = col(field.name), lit(None)
    text, number = (
        (null_lit, value)
        if isinstance(field.dataType, IntegralType)
        else (value, null_lit)
    )
    return [lit(field.name), text.cast("string"), number.cast("long")]
