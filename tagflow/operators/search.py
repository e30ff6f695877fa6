"""Search the archive by hashtag, language and lower bound, keeping the latest matches."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, map_from_arrays, size, when

from tagflow.defaults import LANGUAGE, RESULT_CAP
from tagflow.functions import arguments
from tagflow.functions.arguments import LowerBound, parse_keywords, upper_keyword
from tagflow.functions.dates import utc_midnight
from tagflow.functions.text import extract_watched_tags
from tagflow.operators.cap import cap_results_with_lookback
from tagflow.operators.joins import join_lookup


def search_posts(
    posts: DataFrame,
    keywords: str | Iterable[str],
    since: LowerBound = None,
    lang: str = LANGUAGE,
    cap: int = RESULT_CAP,
) -> DataFrame:
    """Return the latest `cap` posts in `lang` for each keyword, with `keyword` and `hashtag` columns."""
    keywords = parse_keywords(keywords)
    candidates = filter_since(filter_language(posts, lang), since)
    return cap_results_with_lookback(
        explode_by_keyword(candidates, keywords), candidates, len(keywords), cap
    )


def search_new_posts(
    posts: DataFrame,
    since_ids: Mapping[str, int | None],
    lang: str = LANGUAGE,
    cap: int = RESULT_CAP,
) -> DataFrame:
    """Search like `search_posts`, with a separate id lower bound (or None) for each already normalized keyword."""
    min_since_id = None if None in since_ids.values() else min(since_ids.values())
    candidates = filter_since(filter_language(posts, lang), min_since_id)
    since_id = lookup_keyword_id(since_ids)
    matches = explode_by_keyword(candidates, since_ids).filter(
        since_id.isNull() | (col("id") > since_id)
    )
    return cap_results_with_lookback(matches, candidates, len(since_ids), cap)


def filter_hashtag(posts: DataFrame, keyword: str) -> DataFrame:
    """Return posts that contain the keyword as a whole hashtag, ignoring case."""
    return posts.filter(
        size(extract_watched_tags("full_text", parse_keywords(keyword))) > 0
    )


def filter_language(posts: DataFrame, lang: str = LANGUAGE) -> DataFrame:
    """Return posts whose language code is exactly `lang`."""
    return posts.filter(col("lang") == lang)


def filter_since_id(posts: DataFrame, since_id: int) -> DataFrame:
    """Return posts with an id greater than `since_id`."""
    return posts.filter(col("id") > since_id)


def filter_since_date(
    posts: DataFrame, since: date, until: date | None = None
) -> DataFrame:
    """Return posts created on or after the UTC date `since` and, if given, before `until`."""
    posts = posts.filter(col("created_at") >= utc_midnight(since))
    return (
        posts
        if until is None
        else posts.filter(col("created_at") < utc_midnight(until))
    )


def filter_since(posts: DataFrame, since: LowerBound) -> DataFrame:
    """Filter posts by an optional lower bound, either a date or a post id."""
    if since is None:
        return posts
    if isinstance(since, date):
        return filter_since_date(posts, since)
    if isinstance(since, int):
        return filter_since_id(posts, since)
    raise TypeError(f"a lower bound is a date or a post id, not {since!r}")


def explode_by_keyword(posts: DataFrame, keywords: str | Iterable[str]) -> DataFrame:
    """Return one row per post and matching keyword, searching the whole watch list in a single scan."""
    matched_tags = extract_watched_tags("full_text", parse_keywords(keywords))
    return (
        posts.filter(col("full_text").contains("#"))
        .withColumn("keyword", explode(matched_tags))
        .withColumn("hashtag", upper_keyword("keyword"))
    )


def create_watch_list_df(
    spark: SparkSession, keywords: str | Iterable[str]
) -> DataFrame:
    """Create one row per `keyword` with its `hashtag`, so results can include keywords with no matches."""
    keywords_df = spark.range(0, 1, numPartitions=1).select(
        explode(lit(list(parse_keywords(keywords))))
    )
    return keywords_df.toDF("keyword").withColumn("hashtag", upper_keyword("keyword"))


def lookup_keyword_id(ids: Mapping[str, int | None]) -> Column:
    """Look up each row's `keyword` in the `ids` mapping."""
    id_by_keyword = map_from_arrays(
        lit(list(ids)), lit(list(ids.values())).cast("array<long>")
    )
    return id_by_keyword[col("keyword")]


def join_watch_list(tagged_posts: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return one row per post and tag in `tags` that matches a normalized `keyword` in the watch list."""
    keywords = (
        watch_list.select(arguments.clean_keyword("keyword").alias("keyword"))
        .dropna()
        .distinct()
    )
    post_tags = tagged_posts.withColumn("keyword", explode("tags")).drop("tags")
    return join_lookup(post_tags, keywords, "keyword", "semi").withColumn(
        "hashtag", upper_keyword("keyword")
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Normalize each request's keyword and lower bound, and mark it "ok", "bad_keyword" or "bad_bound"."""
    cleaned = requests.withColumns(
        {
            "keyword": arguments.clean_keyword("keyword"),
            "since_date": arguments.since_date("lower_bound"),
            "since_id": arguments.since_id("lower_bound"),
        }
    )
    is_bad_bound = (
        col("lower_bound").isNotNull()
        & col("since_date").isNull()
        & col("since_id").isNull()
    )
    status = (
        when(col("keyword").isNull(), "bad_keyword")
        .when(is_bad_bound, "bad_bound")
        .otherwise("ok")
    )
    return cleaned.select(
        "request_id",
        "keyword",
        arguments.format_search_term("keyword").alias("search_term"),
        upper_keyword("keyword").alias("hashtag"),
        "since_date",
        "since_id",
        status.alias("verdict"),
    )
