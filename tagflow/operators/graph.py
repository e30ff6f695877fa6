"""Graph algorithms on a DataFrame of distinct edges from `src` to `dst`.

Each iteration is a join and an aggregation, so a node's neighbours are never collected into one row. Results
are checkpointed to scratch tables, which truncates lineage and limits recomputation after an executor is lost.
"""

from collections.abc import Callable
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
)

from tagflow.operators.joins import broadcast_if_small, join_skewed
from tagflow.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    write_with_metrics,
)

# A node's outgoing edges are split into salt buckets (`lane`) of roughly this size.
EDGES_PER_LANE = 100_000

_STEPS_PER_CHECKPOINT = 5
_HOPS_PER_PRUNING = 8
_SALTED_JOIN_KEY = ["sender", "lane"]
_DANGLING_POOL_ID = -1


class _Graph(NamedTuple):
    """Nodes with an `id` and salt bucket count (`lanes`), and edges to them keyed by `sender` and salt (`lane`)."""

    nodes: DataFrame
    links: DataFrame
    node_count: int


def page_rank(edges: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute each node's degrees and PageRank `score`. Dangling nodes distribute their score to all nodes.

    A virtual pool node receives a copy of every contribution to a dangling node. It has an edge to every node
    and redistributes that mass along with the teleport probability, so no iteration needs a global sum.
    """
    graph = _build_indexed_graph(edges)
    uniform_weight = lit(1 / max(graph.node_count, 1))
    pool = {
        "id": lit(_DANGLING_POOL_ID),
        "lanes": _num_salt_buckets(lit(graph.node_count)),
    }
    pool_edges = graph.nodes.select("id", "lanes", "is_dead_end").withColumns(
        {
            "sender": pool["id"],
            "lane": _lane("id", pool["lanes"]),
            "share": uniform_weight,
        }
    )

    def add_edges_to_pool(links: DataFrame) -> DataFrame:
        dangling_weights = (
            links.filter("is_dead_end")
            .groupBy("sender", "lane")
            .agg(F.sum("share").alias("share"))
        )
        return links.drop("is_dead_end").unionByName(dangling_weights.withColumns(pool))

    def sum_contributions(links: DataFrame, sender_score: Column) -> DataFrame:
        return links.groupBy("id", "lanes").agg(
            F.sum(sender_score * col("share")).alias("score")
        )

    damped_score = damping * col("score") + when(
        col("sender") == _DANGLING_POOL_ID, 1 - damping
    ).otherwise(0)
    initial_scores = sum_contributions(add_edges_to_pool(pool_edges), lit(1))
    augmented = graph._replace(
        links=add_edges_to_pool(graph.links.unionByName(pool_edges))
    )
    scores = _run_message_passing(
        augmented,
        initial_scores,
        lambda messages: sum_contributions(messages, damped_score),
        steps,
    )
    return graph.nodes.join(scores, "id").select(
        "node", "score", "in_degree", "out_degree"
    )


def propagate_labels(edges: DataFrame, steps: int = 10) -> DataFrame:
    """Run `steps` iterations of label propagation and return each node's `label`.

    `edges` contains each undirected edge once. Each node starts with its own name as its label, then adopts
    the most frequent label among itself and its neighbours. Ties go to the smallest label.
    """

    def select_most_frequent_label(messages: DataFrame) -> DataFrame:
        top_label = min_by("label", struct(-col("count"), "label")).alias("label")
        return (
            messages.groupBy("id", "lanes", "label")
            .count()
            .groupBy("id", "lanes")
            .agg(top_label)
        )

    endpoints = array("src", "dst")
    adjacency = (
        edges.select(explode(endpoints).alias("voter"), "*")
        .select("voter", explode(endpoints))
        .distinct()
    )
    graph = _build_indexed_graph(adjacency.toDF("src", "dst"))
    labels = _run_message_passing(
        graph,
        graph.nodes.select("id", "lanes", col("id").alias("label")),
        select_most_frequent_label,
        steps,
    )
    node_names = broadcast_if_small(graph.nodes.select("id", "node"))
    named_labels = labels.join(node_names, "id").join(
        node_names.toDF("label", "label_name"), "label"
    )
    return named_labels.select("node", col("label_name").alias("label"))


def shortest_hops(edges: DataFrame, start: DataFrame) -> DataFrame:
    """Find every `node` reachable from `start` by unbounded breadth-first search over materialized `edges`.

    `hops` is the node's distance and `via` is its smallest predecessor on a shortest path. Edges into visited
    nodes are pruned every few hops, so the cost per hop does not grow with search depth.
    """
    spark = edges.sparkSession
    scratch_path = new_scratch_path(spark, "reached")
    level = start.select(
        "node", lit(None).cast(start.schema["node"].dataType).alias("via")
    )
    recent_levels = []
    for hops in count():
        frontier, (frontier_size,) = write_with_metrics(
            level, f"{scratch_path}/hops={hops}", F.count("*")
        )
        if not frontier_size:
            break
        recent_levels.append(frontier)
        visited = reduce(DataFrame.unionByName, recent_levels)
        if len(recent_levels) == _HOPS_PER_PRUNING:
            edges = materialize(edges.join(visited, col("dst") == col("node"), "anti"))
            recent_levels = []
        outgoing = edges.join(
            broadcast_if_small(frontier), col("src") == col("node"), "semi"
        )
        neighbours = outgoing.groupBy(col("dst").alias("node")).agg(
            F.min("src").alias("via")
        )
        level = neighbours.join(visited, "node", "anti")
    return spark.read.schema(frontier.withColumn("hops", lit(0)).schema).parquet(
        scratch_path
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `edges` with the smallest node in its `component`.

    Each iteration makes every node's smallest neighbour its parent and rewires the edges to those parents, until
    every component is a star (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components", 2019). An iteration roughly halves a chain's length, so even long chains converge quickly.
    """
    links = materialize(_orient_edges(edges))
    while True:
        metrics = count_if(col("links") > 1), F.sum("links")
        nodes, (unconverged_count, total_degree) = materialize_with_metrics(
            _find_min_parents(links), *metrics
        )
        if not unconverged_count:
            roots = links.select(col("parent").alias("child"), "parent").distinct()
            return links.unionByName(roots).toDF("node", "component")
        for endpoint in ("child", "parent"):
            parent_lookup = nodes.withColumnsRenamed(
                {"node": endpoint, "least_parent": f"of_{endpoint}"}
            )
            links = join_skewed(
                links, parent_lookup, endpoint, "links", total_degree
            ).drop("links")
        new_src = when(col("parent") == col("of_child"), col("child")).otherwise(
            col("of_child")
        )
        rewired = links.select(
            new_src.alias("src"), coalesce("of_parent", "parent").alias("dst")
        )
        links = materialize(_orient_edges(rewired))


def _build_indexed_graph(edges: DataFrame) -> _Graph:
    """Build a graph with order-preserving numeric node IDs. Each edge's `share` is 1 / its source's out-degree."""
    edges = materialize(edges)
    is_source = col("end") == 0
    indexed_nodes = (
        edges.select(posexplode(array("src", "dst")).alias("end", "node"))
        .groupBy("node")
        .agg(
            count_if(~is_source).alias("in_degree"),
            count_if(is_source).alias("out_degree"),
        )
        .orderBy("node")
        .withColumn("id", monotonically_increasing_id())
        .withColumns(
            {
                "lanes": _num_salt_buckets(col("out_degree")),
                "is_dead_end": col("out_degree") == 0,
            }
        )
    )
    nodes, (node_count,) = materialize_with_metrics(indexed_nodes, F.count("*"))
    lookup = broadcast_if_small(nodes)
    links = (
        edges.join(lookup.alias("source"), col("src") == col("source.node"))
        .join(lookup.alias("target"), col("dst") == col("target.node"))
        .select(
            col("source.id").alias("sender"),
            _lane("target.id", col("source.lanes")).alias("lane"),
            (1 / col("source.out_degree")).alias("share"),
            "target.id",
            "target.lanes",
            "target.is_dead_end",
        )
    )
    return _Graph(nodes, links, node_count)


def _run_message_passing(
    graph: _Graph,
    values: DataFrame,
    aggregate_messages: Callable[[DataFrame], DataFrame],
    steps: int,
) -> DataFrame:
    """Send each node's `values` row along its edges and update it with `aggregate_messages`, `steps` times.

    Edges are partitioned once by sender and salt, then cached. Salting distributes a high-degree node's edges
    across tasks, and iterations shuffle only the values.
    """
    links = (
        materialize(graph.links)
        .repartition(*_SALTED_JOIN_KEY)
        .sortWithinPartitions(*_SALTED_JOIN_KEY)
    )
    try:
        links.persist().count()
        for step in range(1, steps + 1):
            values = aggregate_messages(
                _salted_join_links(values.withColumnRenamed("id", "sender"), links)
            )
            if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
                values = materialize(values)
    finally:
        links.unpersist()
    return values


def _salted_join_links(senders: DataFrame, links: DataFrame) -> DataFrame:
    salted_senders = senders.withColumn("lane", explode(sequence(lit(1), "lanes")))
    return links.join(salted_senders.drop("lanes"), _SALTED_JOIN_KEY)


def _num_salt_buckets(out_degree: Column) -> Column:
    return (out_degree / EDGES_PER_LANE).cast("int") + 1


def _lane(target: str, lanes: Column) -> Column:
    return pmod(F.hash(target), lanes) + 1


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger `child` to the smaller `parent`, dropping self-loops and duplicates."""
    child = greatest("src", "dst").alias("child")
    parent = least("src", "dst").alias("parent")
    return edges.filter(col("src") != col("dst")).select(child, parent).distinct()


def _find_min_parents(links: DataFrame) -> DataFrame:
    """Return each non-root `node` with its smallest parent and its degree (`links`)."""
    endpoints = links.select("parent", explode(array("child", "parent")).alias("node"))
    min_parent = F.min("parent").alias("least_parent")
    return (
        endpoints.groupBy("node")
        .agg(min_parent, F.count("*").alias("links"))
        .filter("least_parent < node")
    )
