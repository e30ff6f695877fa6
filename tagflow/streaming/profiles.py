"""Streaming job that maintains each author's latest profile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from tagflow.operators.flatten import author_columns
from tagflow.schemas import build_schema
from tagflow.sources.layered_table import LayeredTable
from tagflow.streaming.runner import for_each_batch, run_streams

_PROFILE_SCHEMA = build_schema(
    user_id=LongType(),
    screen_name=StringType(),
    user_description=StringType(),
    user_location=StringType(),
    following_count=IntegerType(),
    follower_count=IntegerType(),
    user_post_count=IntegerType(),
    first_seen_at=TimestampType(),
    last_seen_at=TimestampType(),
    last_post_id=LongType(),
)


def get_author_profiles_table(spark: SparkSession, path: str) -> LayeredTable:
    """Return the table maintained by `track_profiles`."""
    latest = max_by(
        struct(*_PROFILE_SCHEMA.names[1:]), struct("last_seen_at", "last_post_id")
    )
    return LayeredTable(
        spark,
        path,
        _PROFILE_SCHEMA,
        ["user_id"],
        latest.withField("first_seen_at", F.min("first_seen_at")),
    )


def track_profiles(
    posts: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> None:
    """Upsert each author's most recently fetched profile. A late-arriving older snapshot does not overwrite it."""
    snapshots = posts.filter(col("user.id").isNotNull()).select(
        *author_columns(),
        col("fetched_at").alias("first_seen_at"),
        col("fetched_at").alias("last_seen_at"),
        col("id").alias("last_post_id"),
    )
    table = get_author_profiles_table(posts.sparkSession, path)
    run_streams(for_each_batch(snapshots, table.upsert, checkpoint), every=every)
