"""Reports on recent posts, trends and co-occurrence for all tags in the archive, watched or not."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    desc_nulls_last,
    explode,
    lag,
    lit,
    size,
    sort_array,
    when,
)

from tagflow.defaults import LANGUAGE, WATCH_LIST
from tagflow.functions.arguments import parse_keywords, upper_keyword
from tagflow.functions.dates import created_date, week_start
from tagflow.functions.text import normalize_tag, tags
from tagflow.operators.baskets import (
    count_baskets,
    find_frequent_itemsets,
    compute_item_totals,
    find_similar_items,
)
from tagflow.operators.graph import connected_components
from tagflow.operators.joins import with_group_total
from tagflow.operators.ranking import get_latest_posts, top_per_group
from tagflow.sources.scratch import materialize


def newest_posts_per_tag(
    archive: DataFrame, n: int = 100, lang: str = LANGUAGE
) -> DataFrame:
    """Return the `n` newest posts per tag as precomputed search results. Null timestamps sort last."""
    post_tags = _get_posts_with_tags(archive, lang, "created_at").withColumn(
        "tag", explode("tags")
    )
    ranked = top_per_group(
        post_tags, ["tag"], [desc_nulls_last("created_at"), desc("id")], n
    )
    return ranked.select("tag", "rank_no", "id", "created_at")


def trending_tags(archive: DataFrame, n: int = 10, lang: str = LANGUAGE) -> DataFrame:
    """Return the top `n` tags per week by week-over-week increase in post count."""
    tag_window = Window.partitionBy("tag").orderBy("week_start")
    is_consecutive_week = lag("week_start").over(tag_window) == date_sub(
        "week_start", 7
    )
    previous_count = when(
        is_consecutive_week, lag("post_count").over(tag_window)
    ).otherwise(0)
    increase = col("post_count") - col("previous_count")
    trending = (
        _get_posts_with_tags(
            archive, lang, week_start(created_date("created_at")).alias("week_start")
        )
        .filter(col("week_start").isNotNull())
        .select("week_start", explode("tags").alias("tag"))
        .groupBy("week_start", "tag")
        .agg(count("*").alias("post_count"))
        .withColumn("previous_count", previous_count)
        .filter(increase > 0)
    )
    ranked = top_per_group(trending, ["week_start"], [increase.desc(), "tag"], n)
    return ranked.select("week_start", "rank_no", "tag", "post_count", "previous_count")


def companion_tags(
    archive: DataFrame,
    keywords: Iterable[str] = WATCH_LIST,
    n: int = 20,
    lang: str = LANGUAGE,
) -> DataFrame:
    """Return the `n` unwatched tags that co-occur most often with each watched tag, as watch list candidates.

    `lift` is the ratio of observed co-occurrences to the number expected if the tags were independent.
    """
    watched_tags = lit(list(parse_keywords(keywords)))
    baskets = count_baskets(_get_posts_with_tags(archive, lang), "tags")
    cooccurrences = (
        baskets.withColumn("keyword", explode(array_intersect("items", watched_tags)))
        .withColumn("tag", explode(array_except("items", watched_tags)))
        .groupBy("keyword", "tag")
        .agg(F.sum("weight").alias("shared_posts"))
    )
    totals = compute_item_totals(baskets)
    total_posts = baskets.select(F.sum("weight").cast("double")).scalar()
    count_product = col("tag_posts").cast("double") * col("keyword_posts")
    return (
        top_per_group(cooccurrences, ["keyword"], [desc("shared_posts"), "tag"], n)
        .join(totals.toDF("tag", "tag_posts"), "tag")
        .join(totals.toDF("keyword", "keyword_posts"), "keyword")
        .select(
            upper_keyword("keyword").alias("hashtag"),
            "rank_no",
            "tag",
            "shared_posts",
            "tag_posts",
            (col("shared_posts") * total_posts / count_product).alias("lift"),
        )
    )


def tag_spelling_variants(archive: DataFrame, lang: str = LANGUAGE) -> DataFrame:
    """Find tags that differ only in accents or underscores. A search matches only one of these variants.

    `spelling_share` is the variant's share of all uses of tags with the same normalized form (`family`).
    """
    variant_counts = materialize(
        _get_posts_with_tags(archive, lang)
        .select(explode("tags").alias("tag"))
        .groupBy("tag")
        .agg(count("*").alias("post_count"))
        .withColumn("family", normalize_tag("tag"))
    )
    share = (col("post_count") / col("family_uses")).alias("spelling_share")
    return (
        with_group_total(
            variant_counts, ["family"], F.sum("post_count").alias("family_uses")
        )
        .filter(col("post_count") < col("family_uses"))
        .select("family", "tag", "post_count", share)
    )


def frequent_tag_sets(
    archive: DataFrame, max_size: int = 4, min_posts: int = 3, one_in: int = 2000
) -> DataFrame:
    """Find frequent itemsets of 2 to `max_size` tags.

    A set must appear in at least `min_posts` posts and have a support of at least 1/`one_in` among tagged posts.
    """
    baskets = count_baskets(
        _get_posts_with_tags(archive).filter(size("tags") > 0), "tags"
    )
    tagged_post_count = baskets.agg(F.sum("weight")).first()[0] or 0
    return find_frequent_itemsets(
        baskets, max(min_posts, math.ceil(tagged_post_count / one_in)), max_size
    ).select(
        array_join(sort_array("items"), " ").alias("tag_set"),
        size("items").alias("set_size"),
        col("weight").alias("post_count"),
        (col("weight") / tagged_post_count).alias("support"),
    )


def tag_clusters(archive: DataFrame, min_posts: int = 2, one_in: int = 10) -> DataFrame:
    """Cluster tags into connected components, linking pairs with a Jaccard similarity of at least 1/`one_in`."""
    baskets = count_baskets(_get_posts_with_tags(archive), "tags")
    edges = find_similar_items(baskets, min_posts, one_in).toDF("src", "dst")
    components = connected_components(edges).toDF("tag", "cluster_tag")
    clusters = with_group_total(
        components, ["cluster_tag"], count("*").alias("cluster_size")
    )
    return clusters.select("tag", "cluster_tag", "cluster_size")


def _get_posts_with_tags(
    archive: DataFrame, lang: str | None = None, *columns: Column | str
) -> DataFrame:
    """Return deduplicated posts with their distinct `tags` (possibly empty), optionally filtered by language."""
    extracted_tags = coalesce(tags("full_text"), array())
    if lang is not None:
        extracted_tags = when(col("lang") == lang, extracted_tags)
    return get_latest_posts(archive, extracted_tags.alias("tags"), *columns).filter(
        col("tags").isNotNull()
    )
