"""Streaming sessionization: an author's consecutive posts share a session if they are at most 30 minutes apart.

Event time is bucketed into slots the length of the session gap, so all of an author's posts in one slot share a
session. Posts are pre-aggregated to one span per slot before sorting. This limits skew: an author's rows in one
task are bounded by the number of slots, regardless of post volume.

An occurrence is a post id in a slot. Each session keeps a running total of occurrences in `sightings`, so long
sessions never need recounting. A post has several occurrences only if its duplicates have conflicting timestamps,
and `post_count` is adjusted for these redated posts.

Sessions are partitioned by their UTC start `day`, and a batch reads and rewrites only the partitions that its posts
can affect. The rare session that extends beyond the following day has a null `day` and is read by every batch.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import DateType, LongType, TimestampType

from tagflow.functions.dates import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    created_date,
    time_bucket,
)
from tagflow.operators.flatten import author_columns
from tagflow.operators.joins import join_lookup
from tagflow.schemas import build_schema
from tagflow.sources.folder import ParquetFolder
from tagflow.sources.keyed_table import KeyedTable
from tagflow.sources.scratch import materialize, materialize_with_metrics
from tagflow.streaming.history import BatchHistory
from tagflow.streaming.runner import for_each_batch, run_streams

SESSION_GAP_SECONDS = 30 * SECONDS_PER_MINUTE

_SESSION_SCHEMA = build_schema(
    user_id=LongType(),
    first_post_at=TimestampType(),
    last_post_at=TimestampType(),
    post_count=LongType(),
    sightings=LongType(),
    day=DateType(),
)
_SESSION_KEY = ["user_id", "first_post_at"]
_OCCURRENCE_KEY = ["user_id", "id", "slot"]


def get_author_sessions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by `track_sessions`."""
    return KeyedTable(spark, path, _SESSION_SCHEMA, _SESSION_KEY, partition_by="day")


def track_sessions(
    posts: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> None:
    """Maintain each author's sessions. A late-arriving post can extend a stored session or merge two.

    Occurrences are stored in files alongside the checkpoint, so a post that is fetched twice is counted once.
    """
    valid_posts = posts.select(*author_columns("user_id"), "id", "created_at").dropna()
    process_batch = partial(
        _update_sessions,
        get_author_sessions_table(posts.sparkSession, path),
        checkpoint,
    )
    run_streams(
        for_each_batch(valid_posts, process_batch, f"{checkpoint}/progress"),
        every=every,
    )


def _update_sessions(
    table: KeyedTable, checkpoint: str, batch: DataFrame, name: str
) -> None:
    occurrences = batch.groupBy(
        "user_id", "id", _session_slot("created_at").alias("slot")
    ).agg(
        F.min("created_at").alias("first_post_at"),
        F.max("created_at").alias("last_post_at"),
    )
    history = BatchHistory(
        f"{checkpoint}/sightings", key=["user_id", "id"], grows_along="id"
    )
    incoming_df, history_df = history.add(occurrences, name)
    redated = _record_redated_posts(
        f"{checkpoint}/redated", incoming_df.unionByName(history_df), name
    )
    spans = _aggregate_slot_spans(incoming_df, history_df)
    if table.is_empty():
        table.exchange(
            _add_day_partition(_with_post_count(_merge_spans(spans), redated)),
            name=name,
        )
        return

    candidate_sessions = table.read_for_update().filter(
        _is_candidate_session(incoming_df)
    )
    existing_sessions = join_lookup(
        candidate_sessions, incoming_df.select("user_id").distinct(), "user_id", "semi"
    )
    merged_sessions = _merge_spans(
        spans.unionByName(existing_sessions, allowMissingColumns=True)
    )
    updated_sessions = materialize(merged_sessions.filter("in_batch"))
    session_starts = existing_sessions.withColumn(
        "slot", _session_slot("first_post_at")
    )
    superseded_sessions = materialize(
        session_starts.join(
            _explode_by_slot(updated_sessions), ["user_id", "slot"], "semi"
        )
    )
    table.exchange(
        _add_day_partition(_with_post_count(updated_sessions, redated)),
        superseded_sessions,
        name,
    )


def _add_day_partition(sessions: DataFrame) -> DataFrame:
    first_day = created_date("first_post_at")
    last_day = created_date("last_post_at")
    return sessions.withColumn(
        "day", when(datediff(last_day, first_day) <= 1, first_day)
    ).hint("rebalance", "day")


def _is_candidate_session(incoming_df: DataFrame) -> Column:
    """Build a partition filter for the sessions that the incoming posts can affect.

    A post can join a session that is active in a neighbouring slot. Unless its `day` is null, that session
    started on the slot's day or the day before.
    """
    slots_per_day = SECONDS_PER_DAY // SESSION_GAP_SECONDS
    first_day, last_day = (
        floor((col("slot") + offset) / slots_per_day) for offset in (-1, 1)
    )
    days = (
        incoming_df.select(explode(sequence(first_day - 1, last_day)))
        .distinct()
        .collect()
    )
    return col("day").isNull() | unix_date("day").isin([day for (day,) in days])


def _aggregate_slot_spans(incoming_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Aggregate a batch to one time span per author and slot, with the count of new occurrences."""
    known_occurrences = history_df.select(
        *_OCCURRENCE_KEY, lit(True).alias("is_known")
    ).distinct()
    new_occurrence_count = count_if(col("is_known").isNull()).alias("sightings")
    return (
        incoming_df.join(known_occurrences, _OCCURRENCE_KEY, "left")
        .groupBy("user_id", "slot")
        .agg(*_span_aggregates(), new_occurrence_count, lit(True).alias("in_batch"))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge an author's spans into one session when they are no more than the session gap apart."""
    author_window = Window.partitionBy("user_id").orderBy("first_post_at")
    previous_end = F.max("last_post_at").over(
        author_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("first_post_at") - unix_micros(previous_end)
    return (
        spans.withColumn(
            "is_start", gap_micros > SESSION_GAP_SECONDS * MICROS_PER_SECOND
        )
        .withColumn("session_no", count_if("is_start").over(author_window))
        .groupBy("user_id", "session_no")
        .agg(
            *_span_aggregates(),
            F.sum("sightings").alias("sightings"),
            bool_or("in_batch").alias("in_batch"),
        )
    )


def _record_redated_posts(path: str, occurrences: DataFrame, name: str) -> DataFrame:
    """Append the occurrences of posts that appear in multiple slots, and return all those recorded so far.

    Every batch reads all of these files, so the write is skipped when a batch has no such posts.
    """
    post_window = Window.partitionBy("user_id", "id")
    is_redated = F.min("slot").over(post_window) < F.max("slot").over(post_window)
    redated = (
        occurrences.withColumn("is_redated", is_redated)
        .filter("is_redated")
        .select(*_OCCURRENCE_KEY)
    )
    redated, (row_count,) = materialize_with_metrics(redated, count("*"))
    folder = ParquetFolder(occurrences.sparkSession, path)
    if row_count:
        folder.append_once(redated.hint("rebalance"), name)
    return folder.read_for_update(redated.schema).select(*_OCCURRENCE_KEY)


def _with_post_count(sessions: DataFrame, redated: DataFrame) -> DataFrame:
    if redated.isEmpty():
        return sessions.withColumn("post_count", col("sightings"))
    duplicate_counts = (
        redated.distinct()
        .join(_explode_by_slot(sessions), ["user_id", "slot"])
        .groupBy(*_SESSION_KEY)
        .agg((count("*") - count_distinct("id")).alias("repeats"))
    )
    post_count = col("sightings") - coalesce("repeats", lit(0))
    return join_lookup(sessions, duplicate_counts, _SESSION_KEY, "left").withColumn(
        "post_count", post_count
    )


def _explode_by_slot(sessions: DataFrame) -> DataFrame:
    """Explode each session to one row per slot it covers. Every slot has a post, so post volume bounds the output."""
    return sessions.withColumn(
        "slot",
        explode(
            sequence(_session_slot("first_post_at"), _session_slot("last_post_at"))
        ),
    )


def _span_aggregates() -> list[Column]:
    return [
        F.min("first_post_at").alias("first_post_at"),
        F.max("last_post_at").alias("last_post_at"),
    ]


def _session_slot(timestamp_col: str) -> Column:
    return time_bucket(timestamp_col, SESSION_GAP_SECONDS)
