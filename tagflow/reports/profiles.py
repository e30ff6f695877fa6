"""Author history reports, built from the author snapshot embedded in each fetched post."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    struct,
)

from tagflow.functions.dates import utc_month
from tagflow.operators.flatten import author_columns
from tagflow.operators.ranking import get_max_row_per_key
from tagflow.operators.running import assign_range_slices
from tagflow.sources.scratch import materialize


def author_profile_history(archive: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each author's name, description and location, with validity intervals.

    Snapshots can be heavily skewed towards one author, so runs of unchanged profiles are found within evenly
    sized range slices of the sorted snapshots and then merged across slice boundaries.
    """
    profile = struct(
        *author_columns("screen_name", "user_description", "user_location")
    )
    raw_snapshots = archive.select(
        *author_columns("user_id"), "fetched_at", "id", profile.alias("profile")
    )
    snapshots = get_max_row_per_key(
        raw_snapshots.dropna(subset="user_id"), ["user_id", "fetched_at"], ["id"]
    )
    sliced_snapshots, num_slices = assign_range_slices(
        snapshots, ["user_id"], ["fetched_at"]
    )
    profile_runs = _group_unchanged_profiles(
        sliced_snapshots.repartitionById(num_slices, "slice_no")
    )
    return (
        profile_runs.join(_compute_slice_offsets(profile_runs), ["user_id", "slice_no"])
        .withColumn("version_no", (col("offset") + col("stretch_no")).cast("int"))
        .groupBy("user_id", "version_no", "profile")
        .agg(
            F.min("starts_at").alias("valid_from"),
            max_by(
                coalesce("next_starts_at", "next_slice_starts_at"), "slice_no"
            ).alias("valid_to"),
            F.sum("snapshots").alias("snapshot_count"),
        )
        .select(
            "user_id",
            "version_no",
            "profile.*",
            "valid_from",
            "valid_to",
            "snapshot_count",
        )
    )


def follower_growth(archive: DataFrame) -> DataFrame:
    """Return each author's latest follower count per observed month and the change from the previous one."""
    snapshots = (
        archive.select(*author_columns("user_id", "follower_count"), "fetched_at", "id")
        .filter(col("user_id").isNotNull() & (col("follower_count") >= 0))
        .withColumn("month_start", utc_month("fetched_at"))
    )
    author_window = Window.partitionBy("user_id").orderBy("month_start")
    followers = col("follower_count").cast("long")
    return get_max_row_per_key(
        snapshots, ["user_id", "month_start"], ["fetched_at", "id"]
    ).select(
        "user_id",
        "month_start",
        "follower_count",
        lag("month_start").over(author_window).alias("previous_month"),
        (followers - lag(followers).over(author_window)).alias("follower_change"),
    )


def _group_unchanged_profiles(sliced_snapshots: DataFrame) -> DataFrame:
    """Group consecutive identical profiles into runs, numbered from 1 within each author and slice."""
    slice_window = Window.partitionBy("user_id", "slice_no")
    fetch_time_window = slice_window.orderBy("fetched_at")
    return materialize(
        sliced_snapshots.withColumn(
            "is_start",
            ~col("profile").eqNullSafe(lag("profile").over(fetch_time_window)),
        )
        .withColumn("stretch_no", count_if("is_start").over(fetch_time_window))
        .groupBy("user_id", "slice_no", "stretch_no", "profile")
        .agg(F.min("fetched_at").alias("starts_at"), count("*").alias("snapshots"))
        .withColumn(
            "next_starts_at", lead("starts_at").over(slice_window.orderBy("stretch_no"))
        )
    )


def _compute_slice_offsets(profile_runs: DataFrame) -> DataFrame:
    """Compute the offset from run number to version number and the next slice's start, per author and slice."""
    author_window = Window.partitionBy("user_id").orderBy("slice_no")
    continues_previous_run = col("first_profile").eqNullSafe(
        lag("last_profile").over(author_window)
    )
    return (
        profile_runs.groupBy("user_id", "slice_no")
        .agg(
            count("*").alias("stretches"),
            F.min("starts_at").alias("starts_at"),
            min_by("profile", "stretch_no").alias("first_profile"),
            max_by("profile", "stretch_no").alias("last_profile"),
        )
        .withColumn(
            "new_versions", col("stretches") - continues_previous_run.cast("int")
        )
        .select(
            "user_id",
            "slice_no",
            (F.sum("new_versions").over(author_window) - col("stretches")).alias(
                "offset"
            ),
            lead("starts_at").over(author_window).alias("next_slice_starts_at"),
        )
    )
