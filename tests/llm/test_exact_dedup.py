"""Test exact deduplication against a pure-Python reference and check the Bloom filter's false positive rate."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import expr

from tagflow.llm.exact_dedup import (
    build_duplicate_filter,
    drop_exact_duplicates,
    mark_exact_duplicates,
    text_sha256,
)
from tests.llm.corpus import ascii_lower, make_corpus
from tests.rows import to_multiset


def expected_duplicate_flags(texts):
    ids_by_digest = defaultdict(list)
    expected = Counter()
    for doc_id, text in texts:
        ids_by_digest[sha256(ascii_lower(text).encode()).hexdigest()].append(doc_id)
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    return expected


def test_marks_every_row_and_keeps_one_per_text(spark, texts):
    docs = make_corpus(spark, texts)
    expected = expected_duplicate_flags(texts)
    assert to_multiset(mark_exact_duplicates(docs)) == expected
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated) <= to_multiset(docs)
    assert to_multiset(deduplicated, "doc_id") == Counter(
        (doc_id,) for doc_id, _, _, is_kept, _ in expected if is_kept
    )


@pytest.mark.parametrize("max_filter_words", [1, 2**20])
def test_filter_and_counter_saturation_do_not_change_result(spark, max_filter_words):
    group_sizes = [*range(1, 40), 256, 1_024, *[1] * 500]
    texts = list(
        enumerate(
            f"Text {group}"
            for group, size in enumerate(group_sizes)
            for _ in range(size)
        )
    )
    assert to_multiset(
        mark_exact_duplicates(make_corpus(spark, texts), max_filter_words)
    ) == expected_duplicate_flags(texts)


@pytest.mark.parametrize(("groups", "full_words"), [(2_000, 0), (500, 500)])
def test_nearly_all_unique_rows_skip_shuffle(spark, capsys, groups, full_words):
    """Allow 0.5% false positives, plus about two rows per filter word saturated by more than 15 copies of a text."""
    text = expr(f"if(id < 10000, id % {groups}, id)")
    hashes = spark.range(30_000).withColumn("text", text).select("id", text_sha256())
    unique, candidates = build_duplicate_filter(hashes, 30_000).split(hashes)
    assert unique.filter("id < 10000").isEmpty()
    assert 10_000 <= candidates.count() < 10_100 + 2 * full_words
    unique.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
