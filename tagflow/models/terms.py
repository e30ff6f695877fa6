"""Find words and hashtags that appear in similar contexts to a watched keyword."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    posexplode_outer,
    sqrt,
    substr,
    transform,
    when,
)

from tagflow.defaults import LANGUAGE, WATCH_LIST
from tagflow.functions.arguments import parse_keywords
from tagflow.functions.text import repost_quote, extract_terms
from tagflow.operators.joins import broadcast_if_small, with_group_total
from tagflow.operators.ranking import top_per_group
from tagflow.operators.search import filter_language
from tagflow.sources.scratch import materialize

_CONTEXT_SMOOTHING = 0.75


def similar_terms(
    archive: DataFrame,
    keywords: Iterable[str] = WATCH_LIST,
    n: int = 15,
    lang: str = LANGUAGE,
    window: int = 4,
    min_uses: int = 5,
) -> DataFrame:
    """Return the top `n` terms by context similarity to each keyword, to surface slang and new search terms.

    Each term is represented as a vector of positive pointwise mutual information (PPMI) with the terms up to
    `window` positions away (Levy, Goldberg and Dagan, 2015), and `similarity` is the cosine similarity of two
    vectors. Terms are only compared with keywords, never with each other. Duplicate texts are counted once.
    """
    keywords = parse_keywords(keywords)
    cooccurrences = materialize(_count_cooccurrences(archive, keywords, lang, window))
    term_counts = cooccurrences.filter(col("context").isNull()).select(
        "term", col("count").alias("uses")
    )
    weights = materialize(_compute_positive_pmi(cooccurrences.dropna(subset="context")))

    is_keyword = col("term").isin(*keywords)
    norms = materialize(
        weights.groupBy("term").agg(sqrt(F.sum(col("weight") ** 2)).alias("length"))
    )
    keyword_weights = weights.filter(is_keyword).toDF(
        "keyword", "context", "keyword_weight"
    )
    keyword_norms = norms.filter(is_keyword).toDF("keyword", "keyword_length")
    cosine_similarity = col("overlap") / (col("length") * col("keyword_length"))
    similarities = (
        weights.filter(~is_keyword)
        .join(broadcast_if_small(keyword_weights), "context")
        .groupBy("keyword", "term")
        .agg(F.sum(col("weight") * col("keyword_weight")).alias("overlap"))
        .join(broadcast_if_small(keyword_norms), "keyword")
        .join(norms, "term")
        .join(term_counts.filter(col("uses") >= min_uses), "term")
        .withColumn("similarity", F.round(cosine_similarity, 6))
    )
    top_terms = top_per_group(
        similarities, ["keyword"], [desc("similarity"), "term"], n
    )
    return top_terms.select("keyword", "rank_no", "term", "similarity", "uses")


def _count_cooccurrences(
    archive: DataFrame, keywords: Sequence[str], lang: str, window: int
) -> DataFrame:
    """Count (`term`, `context`) co-occurrences within the window. A null context holds the term's total count."""
    texts = (
        filter_language(archive, lang)
        .select(repost_quote("full_text").alias("text"))
        .distinct()
    )
    normalized_terms = transform(
        extract_terms("text"), lambda term: _normalize_keyword_term(term, keywords)
    )
    position = col("position")
    left_context = F.slice(
        "terms", greatest(position - window, lit(0)) + 1, least(position, lit(window))
    )
    right_context = F.slice("terms", position + 2, window)
    # Use posexplode_outer: with posexplode, Spark infers a filter that tokenizes each text two more times.
    return (
        texts.select(normalized_terms.alias("terms"))
        .select("terms", posexplode_outer("terms").alias("position", "term"))
        .dropna(subset="term")
        .select(
            "term",
            explode(concat(left_context, right_context, array(lit(None)))).alias(
                "context"
            ),
        )
        .groupBy("term", "context")
        .count()
    )


def _normalize_keyword_term(term: Column, keywords: Sequence[str]) -> Column:
    """Strip the leading `#` from keyword hashtags so the hashtag and the plain word count as the same term."""
    is_keyword_hashtag = term.isin([f"#{keyword}" for keyword in keywords])
    return when(is_keyword_hashtag, substr(term, lit(2))).otherwise(term)


def _compute_positive_pmi(cooccurrences: DataFrame) -> DataFrame:
    """Compute pointwise mutual information for each (term, context) pair, keeping only positive values."""
    smoothed_count = F.sum("count") ** _CONTEXT_SMOOTHING
    context_totals = materialize(
        cooccurrences.groupBy("context").agg(smoothed_count.alias("context_total"))
    )
    grand_total = context_totals.select(F.sum("context_total")).scalar()
    expected_count = col("term_total") * col("context_total") / grand_total
    return (
        with_group_total(cooccurrences, ["term"], F.sum("count").alias("term_total"))
        .join(broadcast_if_small(context_totals), "context")
        .select("term", "context", log(col("count") / expected_count).alias("weight"))
        .filter(col("weight") > 0)
    )
