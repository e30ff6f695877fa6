"""Audience reports per hashtag: top authors, reach, overlap and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_position,
    array_remove,
    avg,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    element_at,
    explode,
    greatest,
    least,
    lit,
    months_between,
    posexplode,
    sort_array,
    struct,
    unix_date,
)

from tagflow.functions.dates import month_start
from tagflow.operators.baskets import count_baskets, compute_item_totals, items_after
from tagflow.operators.joins import join_lookup
from tagflow.operators.ranking import top_per_group


def top_authors(landed: DataFrame, n: int = 20) -> DataFrame:
    """Return the top `n` authors by row count per hashtag, with their latest name and follower count.

    Ranking reads only two columns; details are then looked up for the top authors only.
    """
    author_keys = ["hashtag", "user_id"]
    row_counts = (
        landed.dropna(subset="user_id")
        .groupBy(*author_keys)
        .agg(count("*").alias("row_count"))
    )
    top_n = top_per_group(row_counts, ["hashtag"], [desc("row_count"), "user_id"], n)
    return (
        join_lookup(landed, top_n, author_keys)
        .groupBy(*top_n.columns)
        .agg(
            F.max(
                struct("run_date", "created_date", "follower_count", "screen_name")
            ).alias("latest"),
            count_distinct("created_date").alias("active_days"),
        )
        .withColumns(
            {name: col("latest")[name] for name in ("screen_name", "follower_count")}
        )
        .select(
            "hashtag",
            "rank_no",
            "user_id",
            "screen_name",
            "follower_count",
            "row_count",
            "active_days",
        )
    )


def audience_reach(landed: DataFrame) -> DataFrame:
    """Sum follower counts per hashtag and month, over distinct authors (`reach`) and rows (`impressions`)."""
    followers = greatest("follower_count", lit(0))
    return (
        landed.dropna(subset=["user_id", "created_date"])
        .groupBy("hashtag", month_start("created_date").alias("month_start"), "user_id")
        .agg(F.max(followers).alias("reach"), F.sum(followers).alias("impressions"))
        .groupBy("hashtag", "month_start")
        .agg(
            count("*").alias("author_count"),
            F.sum("reach").alias("reach"),
            F.sum("impressions").alias("impressions"),
        )
    )


def audience_overlap(landed: DataFrame) -> DataFrame:
    """Compute the shared author count and Jaccard index for each pair of hashtags.

    Authors are pre-aggregated by hashtag combination, so pairs are generated once per combination. Only
    searched hashtags appear, so their cardinality is bounded by the watch list, not the data volume.
    """
    author_hashtags = (
        landed.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(collect_set("hashtag").alias("used"))
    )
    combinations = count_baskets(author_hashtags, "used")
    audience_sizes = compute_item_totals(combinations)
    # Add a zero-weight combination of all hashtags to include pairs with no shared authors.
    all_hashtags = audience_sizes.agg(
        sort_array(collect_list("item")).alias("items"), lit(0).alias("weight")
    )
    union_size = col("authors_a") + col("authors_b") - col("shared_authors")
    return (
        combinations.unionByName(all_hashtags)
        .select("*", posexplode("items").alias("position", "hashtag_a"))
        .withColumn("hashtag_b", explode(items_after("items", "position")))
        .groupBy("hashtag_a", "hashtag_b")
        .agg(F.sum("weight").alias("shared_authors"))
        .join(audience_sizes.toDF("hashtag_a", "authors_a"), "hashtag_a")
        .join(audience_sizes.toDF("hashtag_b", "authors_b"), "hashtag_b")
        .select("hashtag_a", "hashtag_b", "authors_a", "authors_b", "shared_authors")
        .withColumn("jaccard", col("shared_authors") / union_size)
    )


def author_concentration(landed: DataFrame) -> DataFrame:
    """Compute each hashtag's Gini index and the share of rows from its top author and top 1% of authors.

    To avoid sorting individual authors, those with the same row count are grouped into one histogram bin.
    r rows produce fewer than sqrt(2r) bins.
    """
    activity_histogram = (
        landed.dropna(subset="user_id")
        .groupBy("hashtag", "user_id")
        .agg(count("*").alias("activity"))
        .groupBy("hashtag", "activity")
        .agg(count("*").alias("authors"))
    )
    hashtag_window = Window.partitionBy("hashtag")
    activity = col("activity")
    authors = col("authors")
    total_authors = F.sum(authors).over(hashtag_window)
    authors_above = (
        F.sum(authors).over(hashtag_window.orderBy(activity.desc())) - authors
    )
    authors_below = total_authors - authors_above - authors
    top_percent_authors = greatest(
        least(authors, ceil(total_authors / 100) - authors_above), lit(0)
    )
    total_rows = F.sum(activity * authors)
    return (
        activity_histogram.withColumns(
            {
                "in_top_percent": top_percent_authors,
                "lead": (authors_below - authors_above) / total_authors,
            }
        )
        .groupBy("hashtag")
        .agg(
            F.sum(authors).alias("author_count"),
            total_rows.alias("row_count"),
            (F.max(activity) / total_rows).alias("top_author_share"),
            (F.sum(activity * col("in_top_percent")) / total_rows).alias(
                "top_percent_share"
            ),
            (F.sum(activity * authors * col("lead")) / total_rows).alias("gini"),
        )
    )


def author_retention(landed: DataFrame) -> DataFrame:
    """Compute monthly retention for author cohorts, defined by the month they first used each hashtag."""
    cohort_window = Window.partitionBy("hashtag", "cohort_month")
    months_later = months_between("month", "cohort_month").cast("int")
    return (
        landed.dropna(subset=["user_id", "created_date"])
        .groupBy("hashtag", "user_id")
        .agg(collect_set(month_start("created_date")).alias("months"))
        .select(
            "hashtag",
            array_min("months").alias("cohort_month"),
            explode("months").alias("month"),
        )
        .groupBy("hashtag", "cohort_month", months_later.alias("months_later"))
        .agg(count("*").alias("active_authors"))
        .withColumn("cohort_authors", F.max("active_authors").over(cohort_window))
        .withColumn("retention", col("active_authors") / col("cohort_authors"))
    )


def hashtag_progression(landed: DataFrame, within_days: int = 14) -> DataFrame:
    """Count author-days with one hashtag that are followed by another, and compute the mean gap in days.

    Rows are deduplicated by author, hashtag and day, so the lookahead window is bounded by
    `within_days` times the size of the watch list.
    """
    author_days = (
        landed.select("user_id", "hashtag", unix_date("created_date").alias("day"))
        .dropna()
        .distinct()
    )
    lookahead_window = (
        Window.partitionBy("user_id").orderBy("day").rangeBetween(1, within_days)
    )
    other_hashtags = array_remove(array_distinct("ahead.hashtag"), col("from_hashtag"))
    next_occurrence = element_at(
        "ahead", array_position("ahead.hashtag", col("to_hashtag")).cast("int")
    )
    return (
        author_days.withColumn(
            "ahead",
            sort_array(collect_list(struct("day", "hashtag")).over(lookahead_window)),
        )
        .withColumnRenamed("hashtag", "from_hashtag")
        .withColumn("to_hashtag", explode(other_hashtags))
        .groupBy("from_hashtag", "to_hashtag")
        .agg(
            count("*").alias("followed_days"),
            count_distinct("user_id").alias("author_count"),
            avg(next_occurrence["day"] - col("day")).alias("mean_gap_days"),
        )
    )
