"""Reports on post volume per hashtag and its trends over time."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    grouping_id,
    lit,
    max_by,
    rank,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from tagflow.defaults import LANGUAGE, WATCH_LIST
from tagflow.functions.arguments import parse_keywords, upper_keyword
from tagflow.functions.dates import created_date, month_start
from tagflow.functions.text import extract_watched_tags
from tagflow.operators.flatten import add_calendar_columns, author_columns
from tagflow.operators.ranking import get_latest_posts
from tagflow.operators.series import compute_daily_counts

_GRAINS = ["day", "month", "year", "hashtag", "all"]


def monthly_hashtag_counts(
    archive: DataFrame, keywords: Iterable[str] = WATCH_LIST, lang: str = LANGUAGE
) -> DataFrame:
    """The posts and authors of every watched hashtag per UTC month, over the whole archive, with no cap."""
    watched_tags = when(
        col("lang") == lang, extract_watched_tags("full_text", parse_keywords(keywords))
    )
    post_date = created_date("created_at").alias("created_date")
    posts = get_latest_posts(
        archive, watched_tags.alias("keywords"), post_date, *author_columns("user_id")
    )
    return (
        add_calendar_columns(posts.filter(col("created_date").isNotNull()))
        .withColumn("keyword", explode("keywords"))
        .groupBy(upper_keyword("keyword").alias("hashtag"), "post_year", "post_month")
        .agg(
            count("*").alias("post_count"),
            count_distinct("user_id").alias("author_count"),
        )
    )


def calendar_rollup(landed: DataFrame) -> DataFrame:
    """Count rows and exact distinct authors by hashtag, year, month and day, with subtotals at each `grain`."""
    rollup_cols = ["hashtag", "post_year", "post_month", "post_day"]
    return (
        add_calendar_columns(
            landed.groupBy("hashtag", "created_date", "user_id").count()
        )
        .rollup(*rollup_cols)
        .agg(
            lit(_GRAINS)[bit_count(grouping_id())].alias("grain"),
            F.sum("count").alias("row_count"),
            count_distinct("user_id").alias("author_count"),
        )
        .select("grain", *rollup_cols, "row_count", "author_count")
    )


def daily_hashtag_series(landed: DataFrame) -> DataFrame:
    """Return gap-filled daily row counts per hashtag, with a 7-day moving average and a running total."""
    hashtag_window = Window.partitionBy("hashtag").orderBy("created_date")
    counts = compute_daily_counts(landed, count("*").alias("row_count"))
    return counts.filled_from(counts.first_day).select(
        "hashtag",
        "created_date",
        "row_count",
        avg("row_count").over(hashtag_window.rowsBetween(-6, 0)).alias("mean_7d"),
        F.sum("row_count").over(hashtag_window).alias("running_total"),
    )


def monthly_share_and_growth(landed: DataFrame) -> DataFrame:
    """Compute each hashtag's share of monthly rows, its rank, and its growth over the previous calendar month."""
    monthly_counts = (
        landed.filter(col("created_date").isNotNull())
        .groupBy("hashtag", month_start("created_date").alias("month_start"))
        .agg(count("*").alias("row_count"))
    )
    month_window = Window.partitionBy("month_start")
    hashtag_window = Window.partitionBy("hashtag").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(hashtag_window) == add_months(
        "month_start", -1
    )
    return monthly_counts.select(
        "*",
        (col("row_count") / F.sum("row_count").over(month_window)).alias("month_share"),
        rank().over(month_window.orderBy(desc("row_count"))).alias("rank_no"),
        when(is_consecutive_month, F.lag("row_count").over(hashtag_window))
        .otherwise(0)
        .alias("previous_count"),
    ).withColumn(
        "growth", try_divide(col("row_count") - col("previous_count"), "previous_count")
    )


def surge_episodes(
    landed: DataFrame, baseline_days: int = 28, factor: int = 2, min_authors: int = 3
) -> DataFrame:
    """Find runs of consecutive days on which a hashtag's author count exceeds `factor` times its baseline.

    The baseline is the mean over the preceding `baseline_days`, so days with less history are never flagged.
    """
    authors, day = col("authors"), col("day")
    counts = compute_daily_counts(landed, count_distinct("user_id").alias("authors"))
    hashtag_window = Window.partitionBy("hashtag").orderBy(day)
    baseline_total = coalesce(
        F.sum(authors).over(hashtag_window.rangeBetween(-baseline_days, -1)), lit(0)
    )
    is_surge = (authors >= min_authors) & (
        authors * baseline_days > factor * baseline_total
    )
    return (
        counts.table.withColumn(
            "is_high", is_surge & (day >= counts.first_day + baseline_days)
        )
        .filter("is_high")
        .withColumn("episode", day - row_number().over(hashtag_window))
        .groupBy("hashtag", "episode")
        .agg(
            date_from_unix_date(F.min(day)).alias("start_date"),
            date_from_unix_date(F.max(day)).alias("end_date"),
            count("*").cast("int").alias("day_count"),
            F.sum(authors).alias("author_days"),
            F.max(authors).alias("peak_authors"),
            date_from_unix_date(max_by(day, struct(authors, -day))).alias("peak_date"),
        )
        .drop("episode")
    )


def hashtag_lead_lag(landed: DataFrame, max_lag_days: int = 14) -> DataFrame:
    """Compute the cross-correlation of daily row counts for each hashtag pair at lags up to `max_lag_days`.

    Days without rows contribute nothing to the sums in Pearson's formula, so only non-empty days are joined.
    The sums use exact decimals to distinguish a constant series from a nearly constant one.
    """
    counts = compute_daily_counts(
        landed, count("*").cast("decimal(18, 0)").alias("rows")
    )
    rows = col("rows")
    day = col("day")
    lag = col("lag_days")
    lagged = counts.table.withColumn(
        "lag_days", explode(sequence(lit(0), lit(max_lag_days)))
    )
    day_count = greatest(counts.last_day - counts.first_day + 1 - lag, lit(0)).cast(
        "long"
    )

    def compute_series_stats(prefix: str, in_overlap: Column) -> DataFrame:
        total, sum_squares = (
            F.sum(when(in_overlap, term)) for term in (rows, rows * rows)
        )
        scaled_stddev = sqrt(day_count * sum_squares - total * total).alias(
            f"{prefix}_spread"
        )
        return lagged.groupBy(col("hashtag").alias(f"{prefix}_hashtag"), lag).agg(
            total.alias(f"{prefix}_total"), scaled_stddev
        )

    join_keys = ["lead_hashtag", "follow_hashtag", "lag_days"]
    leading = lagged.select(
        col("hashtag").alias("lead_hashtag"), lag, (day + lag).alias("day"), rows
    )
    following = counts.table.withColumnsRenamed(
        {"hashtag": "follow_hashtag", "rows": "later_rows"}
    )
    products = (
        leading.join(following, "day")
        .groupBy(*join_keys)
        .agg(F.sum(rows * col("later_rows")).alias("products"))
    )
    scaled_covariance = day_count * coalesce("products", lit(0)) - col(
        "lead_total"
    ) * col("follow_total")
    correlation = try_divide(
        scaled_covariance, col("lead_spread") * col("follow_spread")
    )
    return (
        compute_series_stats("lead", day + lag <= counts.last_day)
        .join(compute_series_stats("follow", day - lag >= counts.first_day), "lag_days")
        .filter(col("lead_hashtag") != col("follow_hashtag"))
        .join(products, join_keys, "left")
        .select(
            *join_keys,
            day_count.alias("day_count"),
            when(day_count >= 3, correlation).alias("correlation"),
        )
    )
