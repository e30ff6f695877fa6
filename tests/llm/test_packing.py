"""Test sequence packing against a linear-scan first-fit reference and check that all token IDs round-trip."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest

from tagflow.llm.packing import (
    TournamentTree,
    assemble_sequences,
    pack_documents,
    pack_sequences,
)
from tests.llm.corpus import make_corpus, encode_with_reference_tokenizer, generate_text
from tests.rows import to_multiset


def first_fit(sizes, capacity):
    bin_loads, placements = [], []
    for size in sizes:
        bin_index = next(
            (i for i, load in enumerate(bin_loads) if load + size <= capacity),
            len(bin_loads),
        )
        bin_loads += [0] * (bin_index == len(bin_loads))
        placements.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += size
    return placements


@pytest.mark.parametrize("items", [1, 2, 3, 64, 65, 500])
def test_tournament_tree_matches_first_fit(items):
    sizes = Random(items).choices(range(1, 101), k=items)
    tree = TournamentTree(items, 100)
    assert [tree.place(size) for size in sizes] == first_fit(sizes, 100)


def test_packs_every_token_once_without_gaps(spark, texts, vocabulary):
    packed = pack_documents(
        make_corpus(spark, texts), vocabulary, capacity=128, group_bytes=50_000
    )
    expected = Counter()
    for (doc_id, _), ids in zip(
        texts, encode_with_reference_tokenizer([text for _, text in texts]), strict=True
    ):
        ids = np.array([*ids, 1], "<u4")
        expected.update(
            (doc_id, start, ids[start : start + 128].tobytes(), len(ids))
            for start in range(0, len(ids), 128)
        )
    pieces = packed.orderBy("offset").collect()
    sequences = defaultdict(list)
    assert (
        Counter(
            (piece.doc_id, piece.start, piece.tokens, piece.doc_tokens)
            for piece in pieces
        )
        == expected
    )
    for piece in pieces:
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets
        assert total <= 128
    assembled = {
        row.sequence_id: row.tokens for row in assemble_sequences(packed).collect()
    }
    assert assembled == {
        sequence_id: b"".join(piece.tokens for piece in sequence)
        for sequence_id, sequence in sequences.items()
    }


def test_packs_groups_by_first_fit_decreasing_regardless_of_partitioning(
    spark, vocabulary
):
    docs = make_corpus(
        spark,
        [(doc_id, generate_text(doc_id, words=doc_id % 70)) for doc_id in range(400)],
    )
    packed, packed_repartitioned = (
        pack_documents(df, vocabulary, 256, group_bytes=20_000)
        for df in (docs, docs.repartition(4))
    )
    groups = defaultdict(list)
    for piece in sorted(
        packed.collect(), key=lambda piece: (-piece.length, piece.doc_id, piece.start)
    ):
        groups[piece.sequence_id >> 32].append(piece)
    assert len(groups) > 2
    for pieces in groups.values():
        placements = [(piece.sequence_id % 2**32, piece.offset) for piece in pieces]
        assert placements == first_fit([piece.length for piece in pieces], 256)
    assert to_multiset(packed) == to_multiset(packed_repartitioned)


def test_distributes_duplicate_rows_across_groups(spark, vocabulary):
    packed = pack_documents(
        make_corpus(spark, [(7, "same text")] * 1_000), vocabulary, group_bytes=1_000
    )
    group_sizes = to_multiset(packed.selectExpr("shiftright(sequence_id, 32)"))
    assert group_sizes.total() == 1_000
    assert max(group_sizes.values()) < 150


def test_pack_sequences_assembles_without_extra_shuffle(
    spark, texts, vocabulary, capsys
):
    kwargs = {
        "docs": make_corpus(spark, texts),
        "vocabulary": vocabulary,
        "capacity": 300,
        "group_bytes": 20_000,
    }
    sequences = pack_sequences(**kwargs)
    sequences.explain()
    assert capsys.readouterr().out.count("Exchange") <= 1
    assert sorted(sequences.collect()) == sorted(
        assemble_sequences(pack_documents(**kwargs)).collect()
    )
