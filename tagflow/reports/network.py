"""Graph analysis of mentions and reposts between accounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lower,
)

from tagflow.functions.text import is_repost, mentions, repost_source
from tagflow.operators.graph import page_rank, propagate_labels, shortest_hops
from tagflow.operators.joins import with_group_total
from tagflow.sources.scratch import materialize


def mention_influence(archive: DataFrame, steps: int = 20) -> DataFrame:
    """Compute each account's PageRank in the graph of mentions and reposts."""
    ranks = page_rank(_extract_mention_edges(archive).distinct(), steps)
    return ranks.select(
        col("node").alias("account_name"), "score", "in_degree", "out_degree"
    )


def mention_communities(archive: DataFrame, steps: int = 10) -> DataFrame:
    """Detect communities in the mutual mention graph using label propagation."""
    is_ascending_edge = col("src") < col("dst")
    mutual_edges = (
        _extract_mention_edges(archive)
        .groupBy(least("src", "dst").alias("low"), greatest("src", "dst").alias("high"))
        .agg(
            (bool_or(is_ascending_edge) & bool_or(~is_ascending_edge)).alias(
                "is_mutual"
            )
        )
        .filter("is_mutual")
        .select(col("low").alias("src"), col("high").alias("dst"))
    )
    members = propagate_labels(mutual_edges, steps).toDF("account_name", "community")
    members_with_size = with_group_total(
        members, ["community"], count("*").alias("community_size")
    )
    return members_with_size.select("account_name", "community", "community_size")


def repost_reach_hops(archive: DataFrame) -> DataFrame:
    """Return accounts reachable via reposts from the account with the most reposters, with hop counts."""
    edges = materialize(
        _select_author_texts(archive)
        .filter(is_repost("full_text"))
        .select(repost_source("full_text").alias("src"), col("author").alias("dst"))
        .filter(col("src") != col("dst"))
        .distinct()
    )
    source_node = (
        edges.groupBy(col("src").alias("node"))
        .count()
        .orderBy(desc("count"), "node")
        .limit(1)
    )
    reachable_nodes = shortest_hops(edges, source_node)
    return reachable_nodes.select(
        col("node").alias("account_name"),
        reachable_nodes.filter(col("hops") == 0)
        .select("node")
        .scalar()
        .alias("source_name"),
        "hops",
        col("via").alias("reached_via"),
    )


def _extract_mention_edges(archive: DataFrame) -> DataFrame:
    """Return an edge from each row's author to each account it mentions, excluding self-mentions."""
    return (
        _select_author_texts(archive)
        .filter(col("full_text").contains("@"))
        .select(col("author").alias("src"), explode(mentions("full_text")).alias("dst"))
        .filter(col("src") != col("dst"))
    )


def _select_author_texts(archive: DataFrame) -> DataFrame:
    return archive.select(lower("user.screen_name").alias("author"), "full_text")
