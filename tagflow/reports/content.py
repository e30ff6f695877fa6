"""Content reports per hashtag: distinctive words, mentioned accounts and linked hosts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_distinct,
    desc,
    explode,
)

from tagflow.functions.dates import month_start
from tagflow.functions.text import REPOST_PREFIX, link_hosts, mentions, words
from tagflow.operators.joins import broadcast_if_small
from tagflow.operators.ranking import top_per_group
from tagflow.sources.scratch import materialize

# Sentinel appended to each row's words, so row totals and word counts come from a single scan.
_ANY_WORD = "*"


def distinctive_words(
    landed: DataFrame, n: int = 25, min_lift: float = 1.5
) -> DataFrame:
    """Return each hashtag's `n` most frequent words with at least `min_lift` lift over their overall rate."""
    words_with_sentinel = array_append(words("post_text"), _ANY_WORD)
    word_counts = materialize(
        landed.filter(col("post_text").isNotNull())
        .select("hashtag", explode(words_with_sentinel).alias("word"))
        .groupBy("hashtag", "word")
        .agg(count("*").alias("row_count"))
    )
    hashtag_size = col("row_count").cast("double").alias("size")
    hashtag_totals = word_counts.filter(col("word") == _ANY_WORD).select(
        "hashtag", hashtag_size
    )
    total_rows = hashtag_totals.select(F.sum("size")).scalar()
    high_lift_words = (
        word_counts.filter(col("word") != _ANY_WORD)
        .withColumn("word_rows", F.sum("row_count").over(Window.partitionBy("word")))
        .join(broadcast_if_small(hashtag_totals), "hashtag")
        .withColumn(
            "lift", col("row_count") * total_rows / (col("size") * col("word_rows"))
        )
        .filter(col("lift") >= min_lift)
    )
    top_n = top_per_group(high_lift_words, ["hashtag"], [desc("row_count"), "word"], n)
    return top_n.select("hashtag", "rank_no", "word", "row_count", "lift")


def most_mentioned(landed: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` accounts mentioned by the most authors per hashtag and month, excluding reposts."""
    author_counts = (
        landed.dropna(subset=["user_id", "created_date"])
        .filter(
            col("post_text").contains("@") & ~col("post_text").startswith(REPOST_PREFIX)
        )
        .withColumn("account_name", explode(mentions("post_text")))
        .groupBy(
            "hashtag", month_start("created_date").alias("month_start"), "account_name"
        )
        .agg(count_distinct("user_id").alias("author_count"))
    )
    top_n = top_per_group(
        author_counts,
        ["hashtag", "month_start"],
        [desc("author_count"), "account_name"],
        n,
    )
    return top_n.select(
        "hashtag", "month_start", "rank_no", "account_name", "author_count"
    )


def shared_link_hosts(landed: DataFrame) -> DataFrame:
    """Count rows and distinct authors per hashtag and linked host."""
    return (
        landed.filter(col("post_text").contains("://"))
        .withColumn("host", explode(link_hosts("post_text")))
        .groupBy("hashtag", "host")
        .agg(
            count("*").alias("row_count"),
            count_distinct("user_id").alias("author_count"),
        )
    )
