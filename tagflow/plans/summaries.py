"""Summary statistics for the archive and for landing and delivery folders."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    nullif,
)

from tagflow.functions.dates import created_date
from tagflow.sources.folder import is_first_row_of_file


def count_rows_by_hashtag(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows per hashtag and `group_cols`."""
    return df.groupBy("hashtag", *group_cols).agg(count("*").alias("row_count"))


def count_rows_per_month(delivery_df: DataFrame) -> DataFrame:
    """Count delivery rows per hashtag, year and month."""
    return count_rows_by_hashtag(delivery_df, "post_year", "post_month")


def count_rows_and_authors_per_day(df: DataFrame) -> DataFrame:
    """Count rows and distinct authors per hashtag and day."""
    return df.groupBy("hashtag", "created_date").agg(
        count("*").alias("row_count"), count_distinct("user_id").alias("author_count")
    )


def summarise_hashtags(delivery_df: DataFrame) -> DataFrame:
    """Return row, author and month counts and the first and last date for each delivered hashtag."""
    return delivery_df.groupBy("hashtag").agg(
        count("*").alias("row_count"),
        count_distinct("user_id").alias("author_count"),
        count_distinct("post_year", "post_month").alias("month_count"),
        F.min("created_date").alias("first_date"),
        F.max("created_date").alias("last_date"),
    )


def compute_post_id_coverage(delivery_df: DataFrame) -> DataFrame:
    """Return the row count, null and distinct post id counts, and maximum post id per hashtag."""
    return delivery_df.groupBy("hashtag").agg(
        count("*").alias("row_count"),
        count_if(col("post_id").isNull()).alias("rows_without_id"),
        count_distinct("post_id").alias("distinct_posts"),
        F.max("post_id").alias("max_post_id"),
    )


def summarise_partitions(delivery_scan: DataFrame) -> DataFrame:
    """Count rows, authors, text characters and data files per hashtag in a scan of the delivery folder."""
    return delivery_scan.groupBy("hashtag").agg(
        *_content_aggregates(), count_if(is_first_row_of_file()).alias("files")
    )


def summarise_contents(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows, authors and text characters per hashtag and `group_cols`."""
    return df.groupBy("hashtag", *group_cols).agg(*_content_aggregates())


def summarise_archive_by_day(archive: DataFrame, added_posts: DataFrame) -> DataFrame:
    """Return the archive's row count, newly added row count, author count and follower sum per UTC day."""
    is_stored = col("is_stored")
    stored_posts = archive.select(
        "created_at", "user.id", "user.followers_count", lit(True).alias("is_stored")
    )
    return (
        stored_posts.unionByName(
            added_posts.select("created_at"), allowMissingColumns=True
        )
        .groupBy(created_date("created_at").alias("created_date"))
        .agg(
            count(is_stored).alias("row_count"),
            count_if(is_stored.isNull()).alias("added_rows"),
            count_distinct("id").alias("author_count"),
            F.sum(coalesce("followers_count", lit(0))).alias("follower_sum"),
        )
    )


def join_hashtag_counts(*count_dfs: DataFrame) -> DataFrame:
    """Combine per-hashtag counts into one DataFrame, filling missing counts with 0. Empty hashtags become null."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in unioned.columns
        if name != "hashtag"
    ]
    return (
        unioned.withColumn("hashtag", nullif("hashtag", lit("")))
        .groupBy("hashtag")
        .agg(*totals)
    )


def union_with_labels(label_col: str, **tables: DataFrame) -> DataFrame:
    """Union DataFrames with the same schema, adding each one's name as a leading `label_col` column."""
    labelled_dfs = [
        df.select(lit(label).alias(label_col), "*") for label, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def _content_aggregates() -> list[Column]:
    return [
        count("*").alias("row_count"),
        count_distinct("user_id").alias("author_count"),
        F.sum(coalesce(length("post_text"), lit(0))).alias("text_chars"),
    ]
