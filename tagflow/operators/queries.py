"""Predefined queries that apply individual search and flattening operators to the tables in a data directory."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tagflow.defaults import LANGUAGE, RESULT_CAP, WATCH_LIST
from tagflow.functions import dates
from tagflow.functions.arguments import format_search_term, upper_keyword
from tagflow.functions.text import tags
from tagflow.operators import flatten, search
from tagflow.operators.cap import cap_results
from tagflow.operators.pages import unnest_pages
from tagflow.operators.ranking import get_latest_posts
from tagflow.schemas import LANDING
from tagflow.sources.tables import (
    landing_keyed,
    landing_posts,
    raw_posts,
    search_pages,
    search_requests,
)


def posts_with_tag(
    spark: SparkSession, data_dir: str, keyword: str = "gripe"
) -> DataFrame:
    """Return archive rows that contain the given hashtag."""
    return search.filter_hashtag(raw_posts(spark, data_dir), keyword).select(
        "id", "fetched_at", "full_text"
    )


def posts_in_language(
    spark: SparkSession, data_dir: str, lang: str = LANGUAGE
) -> DataFrame:
    """Return archive rows with the given language code."""
    return search.filter_language(raw_posts(spark, data_dir), lang).select(
        "id", "fetched_at", "lang"
    )


def posts_after_last_seen_id(
    spark: SparkSession, data_dir: str, seen_by: date = date(2024, 1, 1)
) -> DataFrame:
    """Return archive rows with an ID above the high-water mark, the maximum ID fetched before `seen_by`."""
    posts = raw_posts(spark, data_dir)
    last_seen_id = (
        posts.filter(col("fetched_at") < dates.utc_midnight(seen_by))
        .agg(F.max("id"))
        .first()[0]
    )
    return search.filter_since(posts, last_seen_id).select("id", "fetched_at")


def posts_since_date(
    spark: SparkSession, data_dir: str, since: date = date(2024, 1, 1)
) -> DataFrame:
    """Return archive rows created on or after `since`."""
    recent = search.filter_since_date(raw_posts(spark, data_dir), since)
    return recent.select("id", "fetched_at", "created_at")


def full_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full text of each archive row."""
    return raw_posts(spark, data_dir).select("id", flatten.select_full_text())


def flat_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each archive row into the nine `FLAT_POST` columns plus its post ID."""
    return flatten.flatten_posts(raw_posts(spark, data_dir), keep=["id"])


def labelled_posts(
    spark: SparkSession, data_dir: str, keyword: str = "saúde"
) -> DataFrame:
    """Return archive rows that match a keyword, with the hashtag label they would have in the landing table."""
    matches = search.filter_hashtag(raw_posts(spark, data_dir), keyword)
    return flatten.label_hashtag(matches, keyword).select("id", "fetched_at", "hashtag")


def watch_list_matches(
    spark: SparkSession, data_dir: str, keywords: Iterable[str] = WATCH_LIST
) -> DataFrame:
    """Return one row per archive row and matching watch list hashtag."""
    return search.explode_by_keyword(raw_posts(spark, data_dir), keywords).select(
        "id", "fetched_at", "hashtag"
    )


def capped_matches(
    spark: SparkSession, data_dir: str, cap: int = RESULT_CAP
) -> DataFrame:
    """Return the latest `cap` archive rows per watch list hashtag, in any language."""
    matches = search.explode_by_keyword(raw_posts(spark, data_dir), WATCH_LIST)
    return cap_results(matches, cap).select("hashtag", "id", "created_at", "fetched_at")


def page_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per post in each saved result page."""
    posts = unnest_pages(search_pages(spark, data_dir))
    return posts.select(
        "page_id",
        "id",
        "created_at",
        "lang",
        "full_text",
        col("user.id").alias("user_id"),
    )


def keyed_rows_as_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform rows of the wider keyed landing table to the ten-column `LANDING` schema."""
    return flatten.enforce_schema(landing_keyed(spark, data_dir), LANDING)


def search_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search term and hashtag label of each saved result page."""
    return search_pages(spark, data_dir).select(
        "page_id",
        format_search_term("keyword").alias("search_term"),
        upper_keyword("keyword").alias("hashtag"),
    )


def post_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC creation date of each archive row."""
    date_col = dates.created_date("created_at").alias("created_date")
    return raw_posts(spark, data_dir).select("id", "created_at", date_col)


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, month and day columns that delivery adds to each landing row."""
    return flatten.add_calendar_columns(
        landing_posts(spark, data_dir).select("hashtag", "created_date")
    )


def check_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its search term, label, lower bound type and validation result."""
    return search.validate_requests(search_requests(spark, data_dir)).drop("keyword")


def fan_out_keywords(
    spark: SparkSession, data_dir: str, lang: str = LANGUAGE
) -> DataFrame:
    """Match deduplicated posts in `lang` against every keyword ever requested, with no result cap."""
    posts = get_latest_posts(
        raw_posts(spark, data_dir),
        when(col("lang") == lang, tags("full_text")).alias("tags"),
        *flatten.author_columns("user_id"),
        dates.created_date("created_at").alias("created_date"),
    )
    matches = search.join_watch_list(posts, search_requests(spark, data_dir))
    return matches.select("id", "keyword", "hashtag", "user_id", "created_date")
