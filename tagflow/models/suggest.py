"""Suggest a watched hashtag for a post by classifying its text with naive Bayes."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    explode_outer,
    floor,
    get,
    lit,
    log,
    log1p,
    lower,
    regexp_replace,
    size,
    when,
)

from tagflow.defaults import LANGUAGE, WATCH_LIST
from tagflow.functions.arguments import parse_keywords, upper_keyword
from tagflow.functions.dates import utc_midnight
from tagflow.functions.text import extract_watched_tags, words
from tagflow.operators.joins import join_skewed
from tagflow.operators.ranking import get_latest_posts
from tagflow.sources.scratch import materialize_with_metrics

# Pseudocount added to each word, split across hashtags by their priors, to smooth the estimates for rare words.
_PRIOR_POSTS = 5


def suggest_hashtag(
    archive: DataFrame,
    scored_from: date,
    keywords: Iterable[str] = WATCH_LIST,
    lang: str = LANGUAGE,
) -> DataFrame:
    """Return the naive Bayes prediction and the actual hashtag for each post on or after `scored_from`.

    The model is trained on earlier posts with exactly one watched hashtag. Hashtags and keywords are excluded from
    the features. Posts with multiple watched hashtags are dropped. Ties are broken by the order of `keywords`.
    """
    keywords = parse_keywords(keywords)
    is_scored = col("is_scored")
    keyword_col = col("keyword")
    examples, class_counts = materialize_with_metrics(
        _build_examples(archive, scored_from, keywords, lang),
        *(count_if(~is_scored & (keyword_col == keyword)) + 1 for keyword in keywords),
    )
    priors = {
        keyword: count / sum(class_counts)
        for keyword, count in zip(keywords, class_counts, strict=True)
    }
    post_words = examples.withColumn("word", explode_outer("words")).drop("words")

    class_scores = [
        _to_fixed_point(log(lit(prior))) + coalesce(F.sum(col("evidence")[i]), lit(0))
        for i, prior in enumerate(priors.values())
    ]
    predicted_keyword = lit(list(keywords))[
        array_position("scores", array_max("scores")) - 1
    ]
    return (
        join_skewed(
            post_words.filter(is_scored),
            _fit_word_log_likelihoods(post_words, priors),
            "word",
            "scored_uses",
        )
        .groupBy("id", upper_keyword(keyword_col).alias("actual_hashtag"))
        .agg(array(*class_scores).alias("scores"))
        .select(
            "id",
            "actual_hashtag",
            upper_keyword(predicted_keyword).alias("suggested_hashtag"),
        )
    )


def _build_examples(
    archive: DataFrame, scored_from: date, keywords: Sequence[str], lang: str
) -> DataFrame:
    """Return the training posts and the posts to score, with their label (`keyword`) and features (`words`)."""
    is_scored = col("created_at") >= utc_midnight(scored_from)
    is_eligible = (col("lang") == lang) & (
        (size("found") == 1) | (is_scored & (size("found") == 0))
    )
    # Mask keywords with an underscore so a longer hashtag containing one stays a single token, which `words` drops.
    feature_words = words(regexp_replace(lower("full_text"), "|".join(keywords), "_"))
    return get_latest_posts(
        archive.withColumn("found", extract_watched_tags("full_text", keywords)),
        is_scored.alias("is_scored"),
        get("found", 0).alias("keyword"),
        when(is_eligible, feature_words).alias("words"),
    ).dropna(subset=["is_scored", "words"])


def _fit_word_log_likelihoods(
    post_words: DataFrame, priors: Mapping[str, float]
) -> DataFrame:
    """Estimate each word's log likelihood per keyword, up to a constant. Words unseen in training get 0."""
    log_likelihoods = [
        _to_fixed_point(
            log1p(
                count_if(~col("is_scored") & (col("keyword") == keyword))
                / (_PRIOR_POSTS * prior)
            )
        )
        for keyword, prior in priors.items()
    ]
    return (
        post_words.groupBy("word")
        .agg(
            array(*log_likelihoods).alias("evidence"),
            count_if("is_scored").alias("scored_uses"),
        )
        .filter("scored_uses > 0")
    )


def _to_fixed_point(score: Column) -> Column:
    """Convert a score to a fixed-point integer so that sums, and therefore predictions, do not depend on row order."""
    return floor(score * 1_000_000)
