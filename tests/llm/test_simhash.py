"""Test SimHash fingerprints, the Gray code index and connected components against brute-force references."""

from collections import Counter
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tagflow.llm.gray_index import GrayIndex, split_into_pages, compute_gray_ranks
from tagflow.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    rank_by_gray_code,
    mark_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_corpus,
    generate_text,
    split_words,
)
from tests.rows import to_multiset, make_df_from_tuples

NEAR_DUPLICATES = [
    (100 + i, f"{generate_text(i % 3, words=900)} {generate_text(i, words=3)}")
    for i in range(45)
]


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
            for bit in range(64)
        )
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def generate_clustered_fingerprints(count):
    rng = Random(0)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(set(fingerprints)) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.8
            else rng.getrandbits(64)
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize("limit", [0, 2, 5])
def test_index_finds_each_pair_within_hamming_distance_once(limit):
    fingerprints = np.array(generate_clustered_fingerprints(600), np.uint64)
    fingerprints = fingerprints[np.argsort(compute_gray_ranks(fingerprints))]
    is_close = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= limit

    def collect_sorted_pairs(batches):
        return sorted(
            [left, right]
            for batch in batches
            for left, right in zip(*batch, strict=True)
        )

    assert (
        collect_sorted_pairs(GrayIndex(fingerprints).pairs_within(limit))
        == np.argwhere(np.triu(is_close, 1)).tolist()
    )
    cross_index_pairs = GrayIndex(fingerprints[::2]).pairs_with(
        GrayIndex(fingerprints[::3]), limit
    )
    assert (
        collect_sorted_pairs(cross_index_pairs)
        == np.argwhere(is_close[::2, ::3]).tolist()
    )


def test_computes_gray_ranks_and_splits_pages_by_bit_prefix():
    ranks = np.arange(64, dtype=np.uint64)
    codes = ranks ^ ranks >> 1
    assert compute_gray_ranks(codes).tolist() == ranks.tolist()
    assert [len(page) for page in split_into_pages(codes, 20)] == [16] * 4


@pytest.mark.parametrize("page_size", [2, 100])
def test_connected_components_across_pages_match_brute_force(spark, page_size):
    fingerprints = [
        to_signed_int64(bits) for bits in generate_clustered_fingerprints(450)
    ]
    ranked = rank_by_gray_code(
        make_df_from_tuples(
            spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
        )
    )
    edges = link_similar_fingerprints(ranked, 2, page_size)
    close_pairs = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 2
    ]
    assert reference_components(
        fingerprints, to_multiset(edges)
    ) == reference_components(fingerprints, close_pairs)


@pytest.mark.parametrize(
    "texts",
    [EDGE_CASE_TEXTS + NEAR_DUPLICATES + [(200, "copy")] * 300, []],
    ids=["odd", "empty"],
)
def test_marks_every_row_and_keeps_one_per_component(spark, texts):
    rows = [(doc_id, reference_simhash(text)) for doc_id, text in texts]
    fingerprints = {fingerprint for _, fingerprint in rows}
    components = reference_components(
        fingerprints,
        [
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= 2
        ],
    )
    min_id_by_component = {
        component: min(
            (
                doc_id
                for doc_id, fingerprint in rows
                if fingerprint in component and doc_id is not None
            ),
            default=None,
        )
        for component in components.values()
    }
    assert not texts or max(map(len, min_id_by_component)) > 3
    docs = make_corpus(spark, texts)
    assert to_multiset(mark_near_duplicates(docs, page_size=8)) == Counter(
        (*row, min_id_by_component[components[row[1]]]) for row in rows
    )
    deduplicated = drop_near_duplicates(docs)
    assert to_multiset(deduplicated) <= to_multiset(docs)
    assert to_multiset(deduplicated, "doc_id") == Counter(
        (doc_id,) for doc_id in min_id_by_component.values()
    )


def test_only_repeated_rows_are_shuffled_by_drop_duplicates(spark):
    docs = make_corpus(
        spark, [(doc_id, generate_text(doc_id)) for doc_id in [*range(50), 7, 7]]
    )
    df_class = type(docs)
    with patch.object(
        df_class, "dropDuplicates", autospec=True, side_effect=df_class.dropDuplicates
    ) as drop_duplicates_spy:
        deduplicated = drop_near_duplicates(docs)
    assert to_multiset(drop_duplicates_spy.call_args.args[0], "row.doc_id") == {(7,): 3}
    assert to_multiset(deduplicated) <= to_multiset(docs)
    assert to_multiset(deduplicated, "doc_id") == {(doc_id,): 1 for doc_id in range(50)}
