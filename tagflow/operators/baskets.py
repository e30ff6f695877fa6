"""Market basket analysis: find co-occurring items, such as the tags of posts.

A basket table has an array of distinct `items` and a `weight`, the basket's occurrence count. Items that
cannot appear in a result are pruned before candidate generation, so results stay exact. Large baskets are
split into blocks of starting items, so separate tasks can combine each block with the items that follow.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
)

from tagflow.functions.text import fingerprint
from tagflow.operators.joins import broadcast_if_small, join_skewed
from tagflow.sources.scratch import materialize

_ITEMS_PER_BLOCK = 32


def count_baskets(rows: DataFrame, items_col: str) -> DataFrame:
    """Build a basket table from an array column, aggregating duplicate baskets into one weighted row."""
    return materialize(
        rows.groupBy(sort_array(items_col).alias("items")).agg(
            count("*").alias("weight")
        )
    )


def compute_item_totals(baskets: DataFrame) -> DataFrame:
    """Compute the support count of each `item`: the `total` weight of the baskets that contain it."""
    items = baskets.select(explode("items").alias("item"), "weight")
    return items.groupBy("item").agg(F.sum("weight").alias("total"))


def items_after(items_col: Column | str, position_col: str) -> Column:
    """Return the array elements after the zero-based `posexplode` index in `position_col`."""
    return F.slice(items_col, col(position_col) + 2, F.size(items_col))


def find_frequent_itemsets(
    baskets: DataFrame, min_weight: int, max_size: int
) -> DataFrame:
    """Return all itemsets of 2 to `max_size` items with a support count (`weight`) of at least `min_weight`.

    Itemsets are extended one item at a time, starting from their rarest item. Only frequent ones are extended.
    """
    pruned = _sort_items_by_frequency(baskets, min_weight).groupBy(
        col("items.item").alias("items")
    )
    blocks = materialize(
        _split_into_blocks(pruned.agg(F.sum("weight").alias("weight")))
    )
    prefixes = _explode_block_items(blocks).withColumn("items", array("item"))
    levels = []
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(prefixes)
        support_counts = candidates.groupBy("items").agg(
            F.sum("weight").alias("weight")
        )
        levels.append(materialize(support_counts.filter(col("weight") >= min_weight)))
        if size < max_size:
            frequent = materialize(
                candidates.drop("weight").join(
                    broadcast_if_small(levels[-1]), "items", "semi"
                )
            )
            prefixes = _spread(frequent).join(blocks, ["basket", "block"])
    return reduce(DataFrame.unionByName, levels)


def find_similar_items(baskets: DataFrame, min_shared: int, one_in: int) -> DataFrame:
    """Find item pairs (`a`, `b`) that share at least `min_shared` baskets, with Jaccard similarity >= 1 / `one_in`.

    Such items differ in frequency by at most a factor of `one_in`, so other pairs are pruned before aggregation.
    """
    overlap = col("shared")
    union_size = col("a.total") + col("b.total") - col("shared")
    return (
        _explode_block_items(
            _split_into_blocks(_sort_items_by_frequency(baskets, min_shared))
        )
        .select(
            col("item").alias("a"),
            explode(items_after("rest", "position")).alias("b"),
            "weight",
        )
        .filter(col("b.total") <= col("a.total") * one_in)
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("shared"))
        .filter((overlap >= min_shared) & (overlap * one_in >= union_size))
        .select(col("a.item").alias("a"), col("b.item").alias("b"))
    )


def _sort_items_by_frequency(baskets: DataFrame, min_support: int) -> DataFrame:
    """Drop items below `min_support` and sort each basket's remaining items as ascending (total, item) structs."""
    basket_items = (
        baskets.filter(F.size("items") > 1)
        .withColumn("basket", fingerprint(to_json("items")))
        .select("basket", "weight", explode("items").alias("item"))
    )
    return (
        join_skewed(basket_items, compute_item_totals(baskets), "item", "total")
        .filter(col("total") >= min_support)
        .groupBy("basket", "weight")
        .agg(sort_array(collect_list(struct("total", "item"))).alias("items"))
        .drop("basket")
    )


def _split_into_blocks(baskets: DataFrame) -> DataFrame:
    """Return one row per `basket` and `block`, with the items from the start of that block onward in `rest`."""
    block = explode(
        sequence(lit(0), ((F.size("items") - 1) / _ITEMS_PER_BLOCK).cast("int"))
    )
    suffix = F.slice("items", col("block") * _ITEMS_PER_BLOCK + 1, F.size("items"))
    keyed_baskets = baskets.withColumn("basket", fingerprint(to_json("items")))
    return keyed_baskets.withColumn("block", block).select(
        "basket", "block", "weight", suffix.alias("rest")
    )


def _spread(blocks: DataFrame) -> DataFrame:
    """Repartition with a fixed count to prevent AQE coalescing, as small partitions can yield many combinations."""
    return blocks.repartition(
        int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "basket",
        "block",
    )


def _explode_block_items(blocks: DataFrame) -> DataFrame:
    """Explode each block into one row per `item`, with its `position` in `rest`."""
    return _spread(blocks).select(
        "*", posexplode(F.slice("rest", 1, _ITEMS_PER_BLOCK)).alias("position", "item")
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Generate each itemset's one-item extensions from `rest`, with the added item's `block` and `position`."""
    offset = col("position") + col("skipped") + 1
    return itemsets.select(
        "*", posexplode(items_after("rest", "position")).alias("skipped", "added")
    ).select(
        array_append("items", col("added")).alias("items"),
        "basket",
        (col("block") + (offset / _ITEMS_PER_BLOCK).cast("int")).alias("block"),
        (offset % _ITEMS_PER_BLOCK).alias("position"),
        "weight",
    )
