"""Reports on authors' self-reported locations per hashtag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from tagflow.functions.dates import week_start
from tagflow.functions.text import place
from tagflow.operators.joins import join_lookup
from tagflow.operators.ranking import top_per_group
from tagflow.sources.scratch import materialize


def top_locations(landed: DataFrame, n: int = 20) -> DataFrame:
    """Return the top `n` locations by distinct author count per hashtag."""
    location_counts = (
        _get_rows_with_location(landed)
        .groupBy("hashtag", "place")
        .agg(
            count_distinct("user_id").alias("author_count"),
            count("*").alias("row_count"),
        )
    )
    top_n = top_per_group(
        location_counts, ["hashtag"], [desc("author_count"), "place"], n
    )
    return top_n.select("hashtag", "rank_no", "place", "author_count", "row_count")


def location_hotspots(
    landed: DataFrame, min_lift: int = 2, min_authors: int = 3
) -> DataFrame:
    """Find locations and weeks where a hashtag has at least `min_lift` times the expected author count."""
    weekly_location_counts = materialize(
        _get_rows_with_location(landed)
        .filter(col("created_date").isNotNull())
        .groupBy("hashtag", week_start("created_date").alias("week_start"), "place")
        .agg(count_distinct("user_id").alias("author_count"))
    )
    weekly_totals = (
        weekly_location_counts.groupBy("hashtag", "week_start")
        .agg(F.sum("author_count").alias("in_week"))
        .withColumn("in_all", F.sum("in_week").over(Window.partitionBy("hashtag")))
    )
    location_total = F.sum("author_count").over(Window.partitionBy("hashtag", "place"))
    candidates = weekly_location_counts.withColumn("in_place", location_total).filter(
        col("author_count") >= min_authors
    )
    expected_authors = col("in_week").cast("double") * col("in_place") / col("in_all")
    return (
        join_lookup(candidates, weekly_totals, ["hashtag", "week_start"])
        .filter(
            _exact_product("author_count", "in_all")
            >= min_lift * _exact_product("in_week", "in_place")
        )
        .select(
            *weekly_location_counts.columns, expected_authors.alias("expected_authors")
        )
        .withColumn("lift", col("author_count") / col("expected_authors"))
    )


def _get_rows_with_location(landed: DataFrame) -> DataFrame:
    df = landed.withColumn("place", place("user_location"))
    return df.filter(col("user_id").isNotNull() & (col("place") != ""))


def _exact_product(left_col: str, right_col: str) -> Column:
    """Multiply two count columns as decimals to avoid 64-bit overflow."""
    return col(left_col).cast("decimal(19,0)") * col(right_col)
