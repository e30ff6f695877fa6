"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from tagflow.functions.dates import month_start
from tagflow.functions.text import tags
from tagflow.operators.ranking import top_per_group

# 2^14 HyperLogLog registers give a standard error of about 0.8% in 8 KiB.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_MERGE_SALT_BUCKETS = 256


def approx_rolling_authors(landed: DataFrame) -> DataFrame:
    """Estimate daily and rolling 28-day distinct authors per hashtag, for each day with at least one author."""
    rolling_28d_window = (
        Window.partitionBy("hashtag")
        .orderBy(unix_date("created_date"))
        .rangeBetween(-27, 0)
    )
    return (
        landed.dropna(subset=["user_id", "created_date"])
        .groupBy("hashtag", "created_date")
        .agg(hll_sketch_agg("user_id", _HLL_BITS).alias("sketch"))
        .select(
            "hashtag",
            "created_date",
            hll_sketch_estimate("sketch").alias("authors_1d"),
            hll_sketch_estimate(hll_union_agg("sketch").over(rolling_28d_window)).alias(
                "authors_28d"
            ),
        )
    )


def approx_follower_quantiles(landed: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 follower counts across rows, per hashtag and month."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "follower_count", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        landed.filter(col("created_date").isNotNull() & (col("follower_count") >= 0))
        .groupBy("hashtag", month_start("created_date").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def approx_frequent_tags(archive: DataFrame, one_in: int = 500) -> DataFrame:
    """Return tags that account for at least 1 / `one_in` of all tag occurrences, with estimated row counts.

    Tags below half that share are never reported. The sketch tracks 16 * `one_in` tags, which keeps its error
    under a quarter of the share, and the filter threshold is three quarters of the share.
    """
    max_items_tracked = lit(16 * one_in)
    partial_sketch = call_function("approx_top_k_accumulate", "tag", max_items_tracked)
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_items_tracked)
    heavy_hitters = call_function("approx_top_k_estimate", "sketch", lit(2 * one_in))
    global_summary = (
        archive.select(explode(tags("full_text")).alias("tag"))
        .withColumn("lane", spark_partition_id() % _MERGE_SALT_BUCKETS)
        .groupBy("lane")
        .agg(partial_sketch.alias("sketch"), count("*").alias("uses"))
        # Spark cannot combine zero sketches. Grouping by a constant skips the combine on empty input.
        .groupBy(lit("all lanes"))
        .agg(merged_sketch.alias("sketch"), F.sum("uses").alias("uses"))
    )
    return (
        global_summary.select("uses", inline(heavy_hitters))
        .filter(col("count") >= 0.75 * col("uses") / one_in)
        .select(col("item").alias("tag"), col("count").alias("estimated_rows"))
    )


def review_sample(keyed: DataFrame, n: int = 50, seed: int = 0) -> DataFrame:
    """Randomly sample `n` distinct posts per hashtag and month for manual review.

    Selects the lowest hashes, so the sample is deterministic for given posts and seed regardless of row order.
    """
    group_keys = ["hashtag", "month_start"]
    dated_rows = keyed.filter(col("created_date").isNotNull())
    posts = dated_rows.select(
        "hashtag", month_start("created_date").alias("month_start"), "post_id"
    ).distinct()
    group_sizes = posts.groupBy(*group_keys).agg(count("*").alias("group_posts"))
    sampled_posts = top_per_group(
        posts, group_keys, [xxhash64(lit(seed), *posts.columns), "post_id"], n
    )
    return sampled_posts.drop("rank_no").join(group_sizes, group_keys)
