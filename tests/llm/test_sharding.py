"""Test shard assignment against the optimal contiguous partitioning computed by dynamic programming."""

from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest

from tagflow.llm.sharding import assign_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, make_corpus

_random = Random(0)
SKEWED_LENGTH_TEXTS = [
    (doc_id, f"{doc_id % 2_500}" + "é" * int(_random.paretovariate(1.5)))
    for doc_id in range(3_000)
]
HOT_KEY_TEXTS = [(5, "a text with very many copies")] * 1_500


def min_shard_capacity(sizes, num_shards):
    prefix_sums = np.cumsum([0, *sizes])
    min_capacities = prefix_sums
    for _ in range(num_shards - 1):
        min_capacities = np.array(
            [
                np.maximum(
                    min_capacities[: i + 1], prefix_sums[i] - prefix_sums[: i + 1]
                ).min()
                for i in range(len(prefix_sums))
            ]
        )
    return min_capacities[-1]


@pytest.mark.parametrize(
    ("texts", "shards"),
    [
        (EDGE_CASE_TEXTS, 8),
        ([], 8),
        (EDGE_CASE_TEXTS[:3], 8),
        (SKEWED_LENGTH_TEXTS, 1),
        (SKEWED_LENGTH_TEXTS, 8),
        (SKEWED_LENGTH_TEXTS, 40),
        (SKEWED_LENGTH_TEXTS + HOT_KEY_TEXTS, 8),
    ],
    ids=["odd", "empty", "two groups", "one shard", "many", "many shards", "hot"],
)
def test_shards_are_optimally_balanced_and_colocate_duplicates(spark, texts, shards):
    docs = make_corpus(spark, texts)
    sharded = assign_shards(docs, shards)
    assert sorted(sharded.columns) == sorted(docs.columns)
    rows = sorted(sharded.collect(), key=lambda row: (row.shard, row.slot))
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(texts)
    assert all(row.size == len((row.text or "").encode()) + 1 for row in rows)

    groups = [
        list(group)
        for _, group in groupby(rows, lambda row: (row.shard, row.text or ""))
    ]
    assert len(groups) == len({text or "" for _, text in texts})
    rows_by_shard = {
        shard: list(shard_rows)
        for shard, shard_rows in groupby(rows, lambda row: row.shard)
    }
    assert list(rows_by_shard) == list(range(min(shards, len(groups))))
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    max_shard_size = max(
        (sum(row.size for row in shard_rows) for shard_rows in rows_by_shard.values()),
        default=0,
    )
    assert max_shard_size == min_shard_capacity(
        [sum(row.size for row in group) for group in groups], shards
    )
