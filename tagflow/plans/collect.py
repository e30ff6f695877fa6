"""The collect stage: find posts by hashtag, flatten them and append them to landing."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, explode_outer, when

from tagflow.defaults import LANDING_FILES, LANGUAGE, RESULT_CAP, WATCH_LIST
from tagflow.functions.arguments import (
    LowerBound,
    validate_cap,
    parse_keywords,
    upper_keyword,
)
from tagflow.functions.dates import utc_midnight
from tagflow.functions.text import tags, extract_watched_tags
from tagflow.operators import search
from tagflow.operators.cap import cap_results_with_lookback, cap_results
from tagflow.operators.flatten import to_landing_rows
from tagflow.operators.joins import broadcast_if_small
from tagflow.operators.pages import get_first_page_results
from tagflow.sources.archive import scan_page_outlines, scan_pages
from tagflow.sources.folder import ParquetFolder, repartition_evenly
from tagflow.sources.json_lines import validate_lines, write_quarantine
from tagflow.sources.scratch import materialize, scratch_scope
from tagflow.sources.zones import write_landing


def collect_job(
    posts: DataFrame,
    landing: str,
    keywords: str | Iterable[str] = WATCH_LIST,
    since: LowerBound = None,
    lang: str = LANGUAGE,
    cap: int = RESULT_CAP,
    files: int | None = LANDING_FILES,
) -> None:
    """Write the latest `cap` posts per keyword to landing. A post is written once per keyword it matches."""
    write_landing(
        to_landing_rows(search.search_posts(posts, keywords, since, lang, cap)),
        landing,
        files,
    )


def collect_pages(
    spark: SparkSession,
    pages: str,
    landing: str,
    cap: int = RESULT_CAP,
    files: int | None = None,
) -> None:
    """Write the first `cap` posts of each saved search to landing. The search service already filtered them."""
    results = get_first_page_results(
        scan_pages(spark, pages), scan_page_outlines(spark, pages), cap
    )
    write_landing(
        to_landing_rows(results.withColumn("hashtag", upper_keyword("keyword"))),
        landing,
        files,
    )


def collect_lines(
    lines: DataFrame,
    landing: str,
    rejects: str,
    keywords: str | Iterable[str] = WATCH_LIST,
    since: LowerBound = None,
    lang: str = LANGUAGE,
    cap: int = RESULT_CAP,
    files: int | None = LANDING_FILES,
) -> None:
    """Collect posts like `collect_job`, but from raw JSON lines. Invalid lines are quarantined in `rejects`.

    Parsing is the expensive step, so it runs once, and only invalid lines and matches are materialized.
    """
    keywords = parse_keywords(keywords)
    validate_cap(cap)
    is_invalid = col("reason").isNotNull()
    is_match = col("keyword").isNotNull()
    matched_tags = when(
        ~is_invalid & (col("lang") == lang), extract_watched_tags("full_text", keywords)
    )
    with scratch_scope(lines.sparkSession):
        validated = validate_lines(lines).withColumn(
            "keyword", explode_outer(matched_tags)
        )
        invalid_or_matched = materialize(validated.filter(is_invalid | is_match))
        write_quarantine(invalid_or_matched, rejects)
        matches = search.filter_since(invalid_or_matched.filter(is_match), since)
        latest = cap_results(matches, cap, ties=["id", "line_id"])
        write_landing(
            to_landing_rows(latest.withColumn("hashtag", upper_keyword("keyword"))),
            landing,
            files,
        )


def serve_requests(
    posts: DataFrame,
    requests: DataFrame,
    landing: str,
    lang: str = LANGUAGE,
    cap: int = RESULT_CAP,
) -> DataFrame:
    """Write each valid request's results to landing and return per-request stats. Invalid requests are skipped.

    A date bound only drops the oldest rows of a result sorted newest first. Requests for the same keyword
    therefore share one search regardless of their dates, and only a different id bound needs a separate search.
    """
    search_id = F.min("request_id").over(Window.partitionBy("keyword", "since_id"))
    valid_requests = search.validate_requests(requests).filter(col("verdict") == "ok")
    keyed_requests = materialize(valid_requests.withColumn("search", search_id))
    searches = keyed_requests.filter(col("request_id") == col("search")).select(
        "search", "keyword", "since_id"
    )
    candidates = search.filter_language(posts, lang)
    matches = (
        candidates.withColumn("keyword", explode(tags("full_text")))
        .join(broadcast_if_small(searches), "keyword")
        .filter(col("since_id").isNull() | (col("id") > col("since_id")))
    )
    latest = materialize(
        cap_results_with_lookback(
            matches, candidates, searches.count(), cap, by=["search"]
        )
    )
    request_lookup = broadcast_if_small(
        keyed_requests.select("search", "request_id", "hashtag", "since_date")
    )
    in_date_range = col("since_date").isNull() | (
        col("created_at") >= utc_midnight(col("since_date"))
    )
    results = latest.join(request_lookup, "search").filter(in_date_range)
    write_landing(to_landing_rows(results), landing, files=None)
    return _join_landing_stats(
        keyed_requests.select("request_id", "hashtag"), results, "request_id"
    )


def collect_new_posts(
    posts: DataFrame,
    landing: str,
    keywords: str | Iterable[str] = WATCH_LIST,
    lang: str = LANGUAGE,
    cap: int = RESULT_CAP,
    files: int | None = LANDING_FILES,
) -> DataFrame:
    """Append posts with ids above each keyword's high-water mark to landing and return per-keyword stats.

    High-water marks are committed with the rows, so an interruption can neither skip nor duplicate a post.
    """
    spark = posts.sparkSession
    folder = ParquetFolder(spark, landing)
    high_water_marks = [metadata.get("highest_ids", {}) for metadata in folder.notes()]
    since_ids = {
        keyword: max(
            (ids[keyword] for ids in high_water_marks if keyword in ids), default=None
        )
        for keyword in parse_keywords(keywords)
    }
    new_posts = materialize(search.search_new_posts(posts, since_ids, lang, cap))
    max_ids = dict(new_posts.groupBy("keyword").agg(F.max("id")).collect())
    folder.append_once(
        repartition_evenly(to_landing_rows(new_posts), files),
        uuid4().hex,
        {"highest_ids": max_ids},
    )

    watch_list = search.create_watch_list_df(spark, since_ids)
    searches = watch_list.withColumn("since_id", search.lookup_keyword_id(since_ids))
    return _join_landing_stats(searches, new_posts, "keyword").drop("keyword")


def _join_landing_stats(
    searches: DataFrame, results: DataFrame, join_key: str
) -> DataFrame:
    stats = results.groupBy(join_key).agg(
        count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    return searches.join(stats, join_key, "left").fillna({"row_count": 0})
