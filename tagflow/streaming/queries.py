"""Queries that run a streaming job on a source table in a data folder and return the job's output table.

By default a query starts with a new checkpoint in a scratch folder. Given a `work_dir`, it stores its table and
checkpoint there, and the next call with the same folder processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tagflow.schemas import KEYED_LANDING, LANDING_BY_RUN, RAW_POST
from tagflow.sources.scratch import new_scratch_path
from tagflow.sources.tables import table_path
from tagflow.streaming import audience, collect, profiles, sessions, volume
from tagflow.streaming.runner import watch_folder, watch_landing


def stream_collect(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the earliest fetched record for each post and watched hashtag."""
    output_path, checkpoint = _get_stream_paths(spark, work_dir)
    collect.collect_stream(_read_post_stream(spark, data_dir), output_path, checkpoint)
    return (
        collect.get_collected_posts_table(spark, output_path)
        .read()
        .select(*KEYED_LANDING.names)
    )


def stream_hourly_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return on-time and late row counts per watched hashtag and hour."""
    output_path, checkpoint = _get_stream_paths(spark, work_dir)
    volume.count_hours(
        _read_post_stream(spark, data_dir),
        output_path,
        f"{output_path}_late_rows",
        checkpoint,
    )
    return volume.get_hourly_counts_table(spark, output_path).read()


def stream_sliding_authors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return distinct author counts per watched hashtag and sliding 24-hour window."""
    output_path, checkpoint = _get_stream_paths(spark, work_dir)
    audience.count_window_authors(
        _read_post_stream(spark, data_dir), output_path, checkpoint
    )
    return audience.get_window_authors_table(spark, output_path).read()


def stream_daily_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the row count, repost count, maximum follower count and latest run date per hashtag and day."""
    output_path, checkpoint = _get_stream_paths(spark, work_dir)
    landing_df = watch_landing(
        spark, table_path(data_dir, "landing_posts"), LANDING_BY_RUN
    )
    volume.summarise_days(landing_df, output_path, checkpoint)
    return volume.get_daily_summary_table(spark, output_path).read()


def stream_author_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each author's posting sessions."""
    output_path, checkpoint = _get_stream_paths(spark, work_dir)
    sessions.track_sessions(_read_post_stream(spark, data_dir), output_path, checkpoint)
    return (
        sessions.get_author_sessions_table(spark, output_path)
        .read()
        .drop("sightings", "day")
    )


def stream_author_profiles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each author's latest profile and counters."""
    output_path, checkpoint = _get_stream_paths(spark, work_dir)
    profiles.track_profiles(_read_post_stream(spark, data_dir), output_path, checkpoint)
    return (
        profiles.get_author_profiles_table(spark, output_path)
        .read()
        .drop("last_post_id")
    )


def _read_post_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return watch_folder(spark, table_path(data_dir, "raw_posts"), RAW_POST)


def _get_stream_paths(spark: SparkSession, work_dir: str | None) -> tuple[str, str]:
    root = work_dir or new_scratch_path(spark, "stream")
    return f"{root}/table", f"{root}/checkpoint"
