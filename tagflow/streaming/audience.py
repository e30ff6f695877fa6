"""Streaming count of distinct authors per watched hashtag over sliding 24-hour windows."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
)
from pyspark.sql.types import LongType, StringType, TimestampType

from tagflow.defaults import LANGUAGE, WATCH_LIST
from tagflow.functions.dates import SECONDS_PER_HOUR, time_bucket
from tagflow.operators.flatten import author_columns
from tagflow.operators.search import explode_by_keyword, filter_language
from tagflow.schemas import build_schema
from tagflow.sources.keyed_table import KeyedTable
from tagflow.streaming.history import BatchHistory
from tagflow.streaming.runner import for_each_batch, run_streams

# Windows slide by one time slot and span SLOTS_PER_WINDOW slots.
SLOT_SECONDS = 6 * SECONDS_PER_HOUR
SLOTS_PER_WINDOW = 4

_WINDOW_SCHEMA = build_schema(
    hashtag=StringType(),
    window_start=TimestampType(),
    window_end=TimestampType(),
    author_count=LongType(),
)


def get_window_authors_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by `count_window_authors`."""
    return KeyedTable(
        spark, path, _WINDOW_SCHEMA, ["hashtag", "window_start", "window_end"]
    )


def count_window_authors(
    posts: DataFrame,
    path: str,
    checkpoint: str,
    keywords: Iterable[str] = WATCH_LIST,
    lang: str = LANGUAGE,
    every: str | None = None,
) -> None:
    """Count distinct authors per watched hashtag in 24-hour windows that slide every six hours.

    Author activity grows without bound, so it is stored in files alongside the checkpoint rather than in the
    state store. Each batch increments a window's count only for authors not yet counted in that window.
    """
    slot = time_bucket("created_at", SLOT_SECONDS).alias("slot")
    texts = (
        filter_language(posts, lang)
        .select("full_text", *author_columns("user_id"), slot)
        .dropna()
    )
    activity = explode_by_keyword(texts, keywords).select("hashtag", "user_id", "slot")
    history = BatchHistory(
        f"{checkpoint}/activity",
        ["hashtag", "user_id"],
        "slot",
        margin=SLOTS_PER_WINDOW - 1,
    )
    process_batch = partial(
        _add_new_authors, get_window_authors_table(posts.sparkSession, path), history
    )
    run_streams(
        for_each_batch(activity, process_batch, f"{checkpoint}/progress"), every=every
    )


def _add_new_authors(
    table: KeyedTable, history: BatchHistory, batch: DataFrame, name: str
) -> None:
    incoming_df, history_df = history.add(batch.distinct(), name)
    increments = _find_new_author_windows(incoming_df, history_df).select(
        "hashtag",
        _slot_start(col("first_slot")).alias("window_start"),
        _slot_start(col("first_slot") + SLOTS_PER_WINDOW).alias("window_end"),
        lit(1).alias("author_count"),
    )
    table.upsert(increments, struct(F.sum("author_count").alias("author_count")), name)


def _find_new_author_windows(
    incoming_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return one row per hashtag, author and window with activity in `incoming_df` but none in `history_df`.

    Windows are identified by `first_slot`. Each incoming slot yields the windows that contain it, excluding those
    that also contain the author's previous slot, or an already counted slot at or after the incoming one.
    """
    slot = col("slot")
    newest_first = Window.partitionBy("hashtag", "user_id").orderBy(slot.desc())
    first_window = greatest(slot - SLOTS_PER_WINDOW, lead(slot).over(newest_first)) + 1
    last_window = least(
        slot, F.min("counted_slot").over(newest_first) - SLOTS_PER_WINDOW
    )
    return (
        incoming_df.unionByName(
            history_df.withColumn("counted_slot", slot), allowMissingColumns=True
        )
        .withColumns({"first": first_window, "last": last_window})
        .filter(col("first") <= col("last"))
        .select("hashtag", explode(sequence("first", "last")).alias("first_slot"))
    )


def _slot_start(slot: Column) -> Column:
    return timestamp_seconds(slot * SLOT_SECONDS)
