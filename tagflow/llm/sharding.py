"""Partition a corpus into contiguous shards, minimizing the largest shard and keeping identical texts together.

Groups of identical texts are ordered by text hash. A binary search finds the smallest capacity at which greedy
packing fits into the available shards, and that packing defines the shard boundaries.

There are too many groups to collect to the driver, so the search runs on blocks of groups and assumes a block
can be split at any byte. This relaxation gives a lower bound on the capacity. A Spark job then subdivides any
blocks that straddle a boundary, and the search repeats. Once none do, the result is both feasible and optimal.
"""

from bisect import bisect_left, bisect_right, insort
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    count,
    explode,
    expr,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from tagflow.llm.corpus import require_positive, row_as_struct, text_or_empty
from tagflow.operators.running import add_row_index
from tagflow.sources.scratch import materialize

# A block is split into 256 sub-blocks by the next hash bits, or into individual groups if it has few rows.
_SPLIT_BITS = 8
_MAX_BLOCKS_PER_SHARD = 512


class _HashBlock(NamedTuple):
    """A block of groups with hashes from `low` to `high`, which differ only in their lowest `free_bits` bits."""

    low: int
    high: int
    size: int
    rows: int
    free_bits: int


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Add each row's `size`, zero-based `shard` and consecutive `slot` within that shard.

    The size is the text's UTF-8 byte length plus 1. Identical texts get adjacent slots, ordered by id. An
    oversized group can leave shards unused, in which case the largest shards are halved to fill them. Rows are
    shuffled once into even range partitions, which also split large groups, and are materialized in that order.

    Null and empty texts are treated as equal and have size 1. Null ids sort first, and duplicate rows each get a
    slot. Existing `size`, `shard` and `slot` columns are replaced. Empty input produces empty output.
    """
    require_positive(shards=shards)
    size = (octet_length(text_or_empty()).cast("long") + 1).alias("size")
    position = _hash_position()
    row_offsets = np.array(
        _compute_shard_row_offsets(materialize(docs.select(position, size)), shards)
    )

    @arrow_udf("shard int, slot long")
    def get_shard_and_slot(row_numbers: pa.Array) -> pa.Array:
        indices = row_numbers.to_numpy()
        shard = (row_offsets.searchsorted(indices, side="right") - 1).astype(np.int32)
        return pa.StructArray.from_arrays(
            [shard, indices - row_offsets[shard]], ["shard", "slot"]
        )

    sort_keys = ["position", "doc_id", "task"]
    df = docs.drop("size", "shard", "slot").select(
        row_as_struct(), size, position, "doc_id"
    )
    sorted_df = (
        df.withColumn("task", spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    indexed_df, _ = add_row_index(sorted_df.select("row", "size"), "row_no")
    return indexed_df.withColumn("place", get_shard_and_slot("row_no")).select(
        "row.*", "size", "place.*"
    )


def _hash_position() -> Column:
    return xxhash64(text_or_empty()).alias("position")


def _compute_shard_row_offsets(sizes: DataFrame, shards: int) -> list[int]:
    """Return each shard's row offset. Each pass collects at most `_MAX_BLOCKS_PER_SHARD` block totals per shard."""
    blocks = _collect_block_stats(sizes.withColumn("free_bits", lit(64 - _SPLIT_BITS)))
    while True:
        blocks.sort()
        byte_offsets = [0, *accumulate(block.size for block in blocks)]
        boundaries = _find_minimax_boundaries(
            byte_offsets, [block.low == block.high for block in blocks], shards
        )
        blocks_to_split = {
            blocks[i]
            for boundary in boundaries
            if byte_offsets[i := bisect_right(byte_offsets, boundary) - 1] != boundary
        }
        if not blocks_to_split:
            break
        blocks = [
            block for block in blocks if block not in blocks_to_split
        ] + _split_blocks(sizes, blocks_to_split)
    row_offsets = [0, *accumulate(block.rows for block in blocks)]
    starts = _split_largest_shards(
        [bisect_left(byte_offsets, boundary) for boundary in boundaries],
        byte_offsets,
        shards,
    )
    return [row_offsets[start] for start in starts]


def _find_minimax_boundaries(
    byte_offsets: list[int], is_single_group: list[bool], shards: int
) -> list[int]:
    """Return shard boundaries as byte offsets from 0 to the total size, using the smallest feasible capacity."""
    total = byte_offsets[-1]

    def pack_greedily(capacity: int) -> list[int]:
        boundaries = [0]
        while len(boundaries) <= shards and boundaries[-1] < total:
            max_end = min(boundaries[-1] + capacity, total)
            block_index = bisect_right(byte_offsets, max_end) - 1
            boundaries.append(
                byte_offsets[block_index]
                if max_end < total and is_single_group[block_index]
                else max_end
            )
        return boundaries

    return pack_greedily(
        bisect_left(
            range(total),
            True,
            key=lambda capacity: pack_greedily(capacity)[-1] == total,
        )
    )


def _split_largest_shards(
    boundaries: list[int], byte_offsets: list[int], shards: int
) -> list[int]:
    """While unused shards remain, split the largest multi-block shard at a block boundary near its midpoint."""
    while len(boundaries) <= shards:
        splittable = [
            (byte_offsets[end] - byte_offsets[start], start, end)
            for start, end in pairwise(boundaries)
            if end - start > 1
        ]
        if not splittable:
            break
        size, start, end = max(splittable)
        insort(
            boundaries,
            bisect_left(
                byte_offsets, byte_offsets[start] + size // 2, start + 1, end - 1
            ),
        )
    return boundaries


def _split_blocks(sizes: DataFrame, blocks: set[_HashBlock]) -> list[_HashBlock]:
    split_specs = pa.table(
        {
            "level": pa.array([block.free_bits for block in blocks], pa.int32()),
            "prefix": [block.low >> block.free_bits for block in blocks],
            "free_bits": [
                (
                    block.free_bits - _SPLIT_BITS
                    if block.rows > _MAX_BLOCKS_PER_SHARD
                    else 0
                )
                for block in blocks
            ],
        }
    )
    return _collect_block_stats(
        sizes.withColumn(
            "level", explode(lit(sorted({block.free_bits for block in blocks})))
        )
        .withColumn("prefix", expr("shiftright(position, level)"))
        .join(
            broadcast(sizes.sparkSession.createDataFrame(split_specs)),
            ["level", "prefix"],
        )
    )


def _collect_block_stats(sizes: DataFrame) -> list[_HashBlock]:
    by_block = sizes.groupBy(expr("shiftright(position, int(free_bits))"), "free_bits")
    block_stats = by_block.agg(
        F.min("position"), F.max("position"), F.sum("size"), count("*")
    )
    return [
        _HashBlock(*stats, free_bits) for _, free_bits, *stats in block_stats.collect()
    ]
