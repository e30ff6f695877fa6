"""Topic modeling of posts with spherical k-means, implemented on DataFrames to support any vocabulary size."""

from collections import defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    log,
    log1p,
    pmod,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tagflow.functions.dates import month_start
from tagflow.functions.text import fingerprint, words
from tagflow.operators.joins import join_lookup, join_skewed
from tagflow.operators.ranking import top_per_group
from tagflow.sources.scratch import materialize, materialize_with_metrics

_WORDS_PER_NAME = 6
_ITERATIONS_PER_SEEDING = 3
_CANDIDATES_PER_SEED = 64
# Weights are fixed-point integers (millionths), so their sums do not depend on row order.
_VECTOR_SCALE = 1_000_000


class _TermWeights(NamedTuple):
    """A sparse TF-IDF matrix as (`wording`, `word`, `weight`) rows, and its row count."""

    table: DataFrame
    total: int


def post_topics(
    landed: DataFrame, topics: int = 16, min_texts: int = 5, seed: int = 0
) -> DataFrame:
    """Compute each topic's share of rows per hashtag and month.

    Posts are short and have a single topic, so topics are k-means clusters of TF-IDF vectors under cosine
    similarity, named after their highest-weighted words. Texts are deduplicated before training so that a viral
    message does not become its own topic. The vocabulary includes words found in at least `min_texts` distinct
    texts. Rows that share no word with any topic get a null topic, so each month's shares sum to 1.
    """
    posts = materialize(
        landed.filter(col("created_date").isNotNull())
        .withColumn("words", sort_array(coalesce(words("post_text"), array())))
        .groupBy("hashtag", month_start("created_date").alias("month_start"), "words")
        .count()
        .withColumn("wording", fingerprint(concat_ws(" ", "words")))
    )
    tf_idf = _compute_tf_idf(posts.select("wording", "words").distinct(), min_texts)
    assignments = materialize(_cluster_topics(tf_idf, topics, seed))
    month_window = Window.partitionBy("hashtag", "month_start")
    return (
        join_lookup(posts, assignments.select("wording", "topic_no"), "wording", "left")
        .join(_build_topic_names(tf_idf, assignments), "topic_no", "left")
        .groupBy("hashtag", "month_start", "topic_no", "topic_words")
        .agg(F.sum("count").alias("row_count"))
        .withColumn(
            "topic_share", col("row_count") / F.sum("row_count").over(month_window)
        )
    )


def _compute_tf_idf(documents: DataFrame, min_texts: int) -> _TermWeights:
    """Compute TF-IDF vectors with L2 norm `_VECTOR_SCALE`. IDF is smoothed to avoid zero weights."""
    documents, (num_docs,) = materialize_with_metrics(documents, count("*"))
    is_stop_word = col("word").isin(StopWordsRemover.loadDefaultStopWords("portuguese"))
    terms = documents.select("wording", explode("words").alias("word")).filter(
        ~is_stop_word
    )
    idf = log1p(num_docs / col("uses"))
    norm = sqrt(F.sum(idf**2).over(Window.partitionBy("wording")))
    weighted = (
        join_skewed(
            terms, terms.groupBy("word").agg(count("*").alias("uses")), "word", "uses"
        )
        .filter(col("uses") >= min_texts)
        .select(
            "wording",
            "word",
            F.round(_VECTOR_SCALE * idf / norm).cast("long").alias("weight"),
        )
    )
    table, (row_count,) = materialize_with_metrics(weighted, count("*"))
    return _TermWeights(table, row_count)


def _cluster_topics(tf_idf: _TermWeights, topics: int, seed: int) -> DataFrame:
    """Assign each document (`wording`) a `topic_no`, with its cosine similarity to that topic in `likeness`.

    A quarter of the topics are seeded only after the others have been fitted, from documents they fit poorly.
    """
    unassigned = {"topic_no": lit(None).cast("int"), "likeness": lit(0.0)}
    assignments = tf_idf.table.select("wording").distinct().withColumns(unassigned)
    num_initial_topics = 3 * topics // 4
    for new_topics in filter(
        None, [range(num_initial_topics), range(num_initial_topics, topics)]
    ):
        assignments = _seed_new_topics(
            tf_idf, materialize(assignments), new_topics, seed
        )
        for _ in range(_ITERATIONS_PER_SEEDING):
            assignments = _run_kmeans_step(tf_idf, assignments, new_topics.stop)
    return assignments


def _run_kmeans_step(
    tf_idf: _TermWeights, assignments: DataFrame, topics: int
) -> DataFrame:
    """Run one k-means iteration. Centroids are stored in a DataFrame with one row per word."""
    topic_ids = range(topics)
    weight_sums = [
        F.sum(when(col("topic_no") == i, col("weight")).otherwise(0)) for i in topic_ids
    ]
    by_word = tf_idf.table.join(assignments, "wording").groupBy("word")
    centroids, norms = materialize_with_metrics(
        by_word.agg(count("*").alias("uses"), array(*weight_sums).alias("centres")),
        *(sqrt(F.sum(col("centres")[i] ** 2)) for i in topic_ids),
    )
    similarities = [
        F.sum(col("centres")[i] / (_VECTOR_SCALE * (norms[i] or 1)) * col("weight"))
        for i in topic_ids
    ]
    nearest_topic = array_position("cosines", col("likeness")).cast("int") - 1
    return (
        join_skewed(tf_idf.table, centroids, "word", "uses", tf_idf.total)
        .groupBy("wording")
        .agg(array(*similarities).alias("cosines"))
        .withColumn("likeness", array_max("cosines"))
        .select(
            "wording",
            when(col("likeness") > 0, nearest_topic).alias("topic_no"),
            "likeness",
        )
    )


def _seed_new_topics(
    tf_idf: _TermWeights, assignments: DataFrame, new_topics: range, seed: int
) -> DataFrame:
    """Seed each new topic with one document. Candidate sampling favors documents that fit their topic poorly."""
    uniform = (pmod(xxhash64(lit(seed), "wording"), lit(_VECTOR_SCALE)) + 1) / (
        _VECTOR_SCALE + 1
    )
    sampling_key = -log(uniform) * (col("likeness") + 1 / _VECTOR_SCALE) ** 2
    sampled = assignments.orderBy(sampling_key, "wording").limit(
        _CANDIDATES_PER_SEED * len(new_topics)
    )
    by_document = tf_idf.table.join(broadcast(sampled), "wording").groupBy(
        "wording", "likeness"
    )
    candidates = sorted(
        by_document.agg(
            collect_list(struct("word", "weight")).alias("vector")
        ).collect()
    )
    topic_no = col("topic_no")
    for topic_id, seed_doc in zip(
        new_topics, _select_best_seeds(candidates, len(new_topics)), strict=False
    ):
        topic_no = when(col("wording") == lit(seed_doc.wording), topic_id).otherwise(
            topic_no
        )
    return assignments.withColumn("topic_no", topic_no)


def _select_best_seeds(candidates: list[Row], max_seeds: int) -> list[Row]:
    """Greedily select up to `max_seeds` seeds, each maximizing the total similarity gain over all candidates."""
    inverted_index = defaultdict(dict)
    similarities = np.zeros((len(candidates), len(candidates)))
    for i, candidate in enumerate(candidates):
        for word, weight in candidate.vector:
            inverted_index[word][i] = weight / _VECTOR_SCALE
    for _, weights in sorted(inverted_index.items()):
        similarities[np.ix_([*weights], [*weights])] += np.outer(
            [*weights.values()], [*weights.values()]
        )
    best_similarity = np.array([candidate.likeness for candidate in candidates])
    seeds = []
    while (
        len(seeds) < max_seeds
        and (gains := np.maximum(similarities - best_similarity, 0).sum(axis=1)).any()
    ):
        best_similarity = np.maximum(best_similarity, similarities[gains.argmax()])
        seeds.append(candidates[gains.argmax()])
    return seeds


def _build_topic_names(tf_idf: _TermWeights, assignments: DataFrame) -> DataFrame:
    weights = (
        tf_idf.table.join(assignments, "wording")
        .groupBy("topic_no", "word")
        .sum("weight")
    )
    top_words = top_per_group(
        weights, ["topic_no"], [desc("sum(weight)"), "word"], _WORDS_PER_NAME
    )
    ranked_words = sort_array(collect_list(struct("rank_no", "word")))["word"]
    return broadcast(
        top_words.groupBy("topic_no").agg(
            concat_ws(" ", ranked_words).alias("topic_words")
        )
    )
