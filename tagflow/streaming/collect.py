"""Streaming ingestion of fetched posts that match the watch list."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by
from pyspark.sql.types import TimestampType

from tagflow.defaults import LANGUAGE, WATCH_LIST
from tagflow.operators.flatten import to_landing_rows
from tagflow.operators.search import explode_by_keyword, filter_language
from tagflow.schemas import KEYED_LANDING, build_schema
from tagflow.sources.keyed_table import KeyedTable
from tagflow.streaming.runner import run_streams, upsert_each_batch

_COLLECTED_SCHEMA = build_schema(KEYED_LANDING, fetched_at=TimestampType())


def get_collected_posts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the landing table maintained by `collect_stream`, with one row per post and hashtag."""
    return KeyedTable(
        spark, path, _COLLECTED_SCHEMA, ["post_id", "hashtag"], grows_along="post_id"
    )


def collect_stream(
    posts: DataFrame,
    landing: str,
    checkpoint: str,
    keywords: Iterable[str] = WATCH_LIST,
    lang: str = LANGUAGE,
    every: str | None = None,
) -> None:
    """Upsert one row per post and watched hashtag, keeping the earliest fetch regardless of arrival order."""
    matches = explode_by_keyword(filter_language(posts, lang), keywords).withColumn(
        "post_id", col("id")
    )
    table = get_collected_posts_table(posts.sparkSession, landing)
    earliest_record = min_by(table.values(), "fetched_at")
    writer = upsert_each_batch(
        to_landing_rows(matches, _COLLECTED_SCHEMA), table, checkpoint, earliest_record
    )
    run_streams(writer, every=every)
