"""Coverage reports on the posts that the hashtag search matches and misses."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    min_by,
    posexplode_outer,
    size,
    when,
)

from tagflow.defaults import LANGUAGE, RESULT_CAP, WATCH_LIST
from tagflow.functions.arguments import parse_keywords, upper_keyword
from tagflow.functions.dates import utc_midnight, utc_month, whole_seconds_between
from tagflow.functions.text import tags, tokens, extract_watched_tags
from tagflow.operators.cap import cap_results
from tagflow.operators.joins import join_lookup
from tagflow.operators.pages import get_latest_pages
from tagflow.operators.ranking import get_latest_posts
from tagflow.operators.running import add_running_aggregate
from tagflow.operators.search import explode_by_keyword, create_watch_list_df
from tagflow.sources.scratch import materialize


def search_funnel(
    archive: DataFrame,
    since: date,
    keywords: Iterable[str] = WATCH_LIST,
    lang: str = LANGUAGE,
    cap: int = RESULT_CAP,
) -> DataFrame:
    """Count the rows remaining after each search filter and the rows dropped by the cap, per keyword."""
    keywords = parse_keywords(keywords)
    matches_language = col("lang") == lang
    is_match = matches_language & (col("created_at") >= utc_midnight(since))
    funnel_cols = [
        "keyword",
        "created_at",
        matches_language.alias("in_language"),
        is_match.alias("is_match"),
    ]
    tagged_posts = materialize(
        explode_by_keyword(archive, keywords).select(*funnel_cols)
    )
    funnel_counts = tagged_posts.groupBy("keyword").agg(
        count("*").alias("tagged_rows"),
        count_if("in_language").alias("language_rows"),
        count_if("is_match").alias("matched_rows"),
    )
    capped_stats = (
        cap_results(tagged_posts.filter("is_match"), cap, ties=[])
        .groupBy("keyword")
        .agg(count("*").alias("kept_rows"), F.min("created_at").alias("oldest_kept_at"))
    )
    return (
        create_watch_list_df(archive.sparkSession, keywords)
        .join(funnel_counts, "keyword", "left")
        .join(capped_stats, "keyword", "left")
        .fillna(0)
        .select(
            "hashtag",
            "tagged_rows",
            "language_rows",
            "matched_rows",
            "kept_rows",
            (col("matched_rows") - col("kept_rows")).alias("cut_rows"),
            "oldest_kept_at",
        )
    )


def missed_keyword_posts(
    archive: DataFrame, keywords: Iterable[str] = WATCH_LIST, lang: str = LANGUAGE
) -> DataFrame:
    """Find posts that contain a keyword in a longer tag, as a word or as a substring, but not as an exact tag.

    Such posts are rare, and only their text is shuffled and classified.
    """
    text, keyword = col("text"), col("keyword")
    substring_matches = array(
        *(when(text.contains(kw), kw).otherwise("") for kw in parse_keywords(keywords))
    )
    annotated_posts = archive.withColumn(
        "text", when(col("lang") == lang, lower("full_text"))
    ).withColumn(
        "missed", array_except(array_remove(substring_matches, ""), tags(text))
    )
    miss_kind = (
        when(col("near_tag").isNotNull(), "longer_tag")
        .when(array_contains(tokens(text), keyword), "bare_word")
        .otherwise("inside_word")
    )
    return (
        get_latest_posts(
            annotated_posts, "missed", when(size("missed") > 0, text).alias("text")
        )
        .withColumn("keyword", explode("missed"))
        .withColumn(
            "near_tag",
            array_min(F.filter(tags(text), lambda tag: tag.contains(keyword))),
        )
        .select("id", "keyword", miss_kind.alias("miss_kind"), "near_tag")
    )


def hashtag_language_mix(
    archive: DataFrame, keywords: Iterable[str] = WATCH_LIST
) -> DataFrame:
    """Count posts per watched hashtag and language label to show what the language filter drops."""
    watched_tags = extract_watched_tags("full_text", parse_keywords(keywords))
    language_counts = (
        get_latest_posts(archive, "lang", watched_tags.alias("keywords"))
        .select("lang", explode("keywords").alias("keyword"))
        .groupBy(upper_keyword("keyword").alias("hashtag"), "lang")
        .agg(count("*").alias("post_count"))
    )
    hashtag_totals = language_counts.groupBy("hashtag").agg(
        F.sum("post_count").alias("total")
    )
    lang_share = (col("post_count") / col("total")).alias("lang_share")
    return language_counts.join(broadcast(hashtag_totals), "hashtag").select(
        *language_counts.columns, lang_share
    )


def page_coverage_audit(outlines: DataFrame) -> DataFrame:
    """Report missing, retried and empty pages, plus entry and distinct post counts, per saved search."""
    saved_page_counts = outlines.groupBy("search_id").agg(
        count("*").alias("saved_pages")
    )
    entries = get_latest_pages(
        outlines, array_compact("posts")["id"].alias("ids")
    ).select("search_id", "page_no", posexplode_outer("ids").alias("position", "id"))
    is_first_row_of_page = coalesce("position", lit(0)) == 0
    last_page = greatest(F.max("page_no"), lit(0))
    coverage = entries.groupBy("search_id").agg(
        count_if(is_first_row_of_page).alias("page_count"),
        (last_page - count_if(is_first_row_of_page & (col("page_no") >= 1))).alias(
            "missing_pages"
        ),
        count_if(col("position").isNull()).alias("empty_pages"),
        count("position").alias("entry_count"),
        count_distinct("id").alias("distinct_posts"),
    )
    return saved_page_counts.join(coverage, "search_id")


def arrival_delay_report(archive: DataFrame) -> DataFrame:
    """Report ingestion latency per month and the number of posts that arrived after month end.

    Percentiles are exact, computed from a cumulative count over each month's distinct delays.
    """
    created_month = utc_month("created_at")
    original_created_at = min_by("created_at", "fetched_at")
    delay_histogram = materialize(
        archive.groupBy("id")
        .agg(
            F.min("fetched_at").alias("arrived_at"),
            original_created_at.alias("created_at"),
        )
        .dropna(subset="created_at")
        .groupBy(
            created_month.alias("month_start"),
            whole_seconds_between("created_at", "arrived_at").alias("delay"),
        )
        .agg(
            count("*").alias("posts"),
            count_if(utc_month("arrived_at") > created_month).alias("after_month"),
        )
    )
    monthly_totals = delay_histogram.groupBy("month_start").agg(
        F.sum("posts").alias("post_count"),
        F.sum("after_month").alias("after_month_posts"),
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(
            when(100 * col("posts_so_far") >= percent * col("post_count"), col("delay"))
        )

    cumulative_counts = add_running_aggregate(
        delay_histogram,
        "posts_so_far",
        F.sum,
        "posts",
        by=["month_start"],
        order=["delay"],
    )
    return (
        join_lookup(cumulative_counts, monthly_totals, "month_start")
        .groupBy(*monthly_totals.columns)
        .agg(
            compute_percentile(50).alias("median_seconds"),
            compute_percentile(95).alias("p95_seconds"),
            F.max("delay").alias("max_seconds"),
        )
    )
