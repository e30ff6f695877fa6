"""Streaming hourly and daily aggregates of post volume per hashtag."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros, window
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, TimestampType

from tagflow.defaults import LANGUAGE, WATCH_LIST
from tagflow.functions.dates import SECONDS_PER_DAY, MICROS_PER_SECOND
from tagflow.functions.text import REPOST_PREFIX
from tagflow.operators.search import explode_by_keyword, filter_language
from tagflow.schemas import build_schema
from tagflow.sources.folder import ParquetFolder
from tagflow.sources.keyed_table import KeyedTable
from tagflow.streaming.runner import for_each_batch, run_streams, upsert_each_batch

LATE_AFTER_SECONDS = SECONDS_PER_DAY

# The aggregates are small, so cap the output files per batch regardless of the number of shuffle partitions.
_FILES_PER_BATCH = 8

_HOURLY_SCHEMA = build_schema(
    hashtag=StringType(),
    hour_start=TimestampType(),
    on_time_rows=LongType(),
    late_rows=LongType(),
)
_DAILY_SCHEMA = build_schema(
    hashtag=StringType(),
    created_date=DateType(),
    row_count=LongType(),
    repost_rows=LongType(),
    max_followers=IntegerType(),
    last_run_date=DateType(),
)


def get_hourly_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by `count_hours`."""
    return KeyedTable(spark, path, _HOURLY_SCHEMA, ["hashtag", "hour_start"])


def get_daily_summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by `summarise_days`."""
    return KeyedTable(spark, path, _DAILY_SCHEMA, ["hashtag", "created_date"])


def count_hours(
    posts: DataFrame,
    path: str,
    late_path: str,
    checkpoint: str,
    keywords: Iterable[str] = WATCH_LIST,
    lang: str = LANGUAGE,
    every: str | None = None,
) -> None:
    """Count rows per watched hashtag and UTC hour, and copy rows fetched over a day late to `late_path`.

    Lateness is computed from each row's own timestamps, so it does not depend on which batch the row arrives in.
    The state store holds one entry per hashtag and hour.
    """
    spark = posts.sparkSession
    matches = explode_by_keyword(filter_language(posts, lang), keywords)
    delay_micros = unix_micros("fetched_at") - unix_micros("created_at")
    is_late = delay_micros > LATE_AFTER_SECONDS * MICROS_PER_SECOND
    counts = (
        matches.groupBy("hashtag", window("created_at", "1 hour"))
        .agg(
            count_if(~is_late).alias("on_time_rows"),
            count_if(is_late).alias("late_rows"),
        )
        .withColumn("hour_start", col("window.start"))
        .coalesce(_FILES_PER_BATCH)
    )
    write_late_rows = ParquetFolder(spark, late_path).append_once
    run_streams(
        upsert_each_batch(
            counts, get_hourly_counts_table(spark, path), f"{checkpoint}/counts"
        ),
        for_each_batch(matches.filter(is_late), write_late_rows, f"{checkpoint}/late"),
        every=every,
    )


def summarise_days(
    landed: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> None:
    """Aggregate landing rows per hashtag and day. A late-arriving row updates the day it was created on.

    The state store holds one entry per hashtag and day.
    """
    daily_summary = landed.groupBy("hashtag", "created_date").agg(
        count("*").alias("row_count"),
        count_if(col("post_text").startswith(REPOST_PREFIX)).alias("repost_rows"),
        F.max("follower_count").alias("max_followers"),
        F.max("run_date").alias("last_run_date"),
    )
    table = get_daily_summary_table(landed.sparkSession, path)
    run_streams(
        upsert_each_batch(daily_summary.coalesce(_FILES_PER_BATCH), table, checkpoint),
        every=every,
    )
