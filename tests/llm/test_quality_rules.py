"""Test quality rule metrics against a pure-Python reference and check the thresholds on injected outliers."""

from collections import Counter
from random import Random

import pytest

from tagflow.llm.quality_rules import (
    compute_adaptive_fences,
    apply_quality_rules,
    drop_rule_breakers,
    compute_text_counts,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, make_corpus, generate_text, split_words
from tests.rows import to_multiset, make_df_from_tuples

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_computes_metrics_for_every_row_and_drops_failures(spark, texts):
    docs = make_corpus(spark, texts)
    results = apply_quality_rules(docs)
    filtered = drop_rule_breakers(docs)
    assert to_multiset(results, "doc_id", *METRIC_COLUMNS) == Counter(
        (doc_id, *expected_metrics(text)) for doc_id, text in texts
    )
    assert results.filter("kept IS NULL OR kept AND base_failed").isEmpty()
    assert to_multiset(filtered, "doc_id") == to_multiset(
        results.filter("kept"), "doc_id"
    )
    assert filtered.columns == docs.columns


def test_metrics_match_reference_on_overlapping_repeats_and_at_base_thresholds(spark):
    rng = Random(0)
    words = [str(i) for i in range(100)]
    texts = [
        "".join(rng.choices(["a ", "b ", "\n", "\r\n", " "], k=rng.randrange(150)))
        for _ in range(300)
    ]
    boundary_cases = [
        words[:19],
        words[:20],
        words[:85] + words[:15],
        words[:84] + words[:15],
    ]
    texts += map(" ".join, [*boundary_cases, ["a"] * 8, ["a"] * 9])
    assert [expected_metrics(text)[-1] for text in texts[300:304]] == [
        True,
        False,
        False,
        True,
    ]
    actual = to_multiset(
        compute_text_counts(make_corpus(spark, list(enumerate(texts)))),
        "doc_id",
        *METRIC_COLUMNS,
    )
    assert actual == Counter(
        (doc_id, *expected_metrics(text)) for doc_id, text in enumerate(texts)
    )


def test_thresholds_fall_back_from_source_to_language_to_corpus(spark):
    def generate_table_text(seed):
        return generate_text(seed).replace(" ", "| ")

    baseline = [(generate_text(seed), "en", "news") for seed in range(300)] + [
        (generate_table_text(seed), "en", "tables") for seed in range(20)
    ]
    baseline += [(generate_table_text(seed), None, f"site{seed}") for seed in range(20)]
    test_groups = [
        ("en", "news"),
        ("en", "tables"),
        ("en", None),
        (None, "rare"),
        ("xx", "rare"),
    ]
    rows = [(0, *row, None) for row in baseline] + [
        (doc_id, generate_table_text(99), *group, None)
        for doc_id, group in enumerate(test_groups, 1)
    ]
    rejected = (
        apply_quality_rules(
            make_df_from_tuples(spark, rows, DOCUMENT_SCHEMA), min_group_docs=20
        )
        .filter("NOT kept")
        .collect()
    )
    assert {row.doc_id: row.broken_rules for row in rejected} == dict.fromkeys(
        [1, 3, 5], ["symbols"]
    )


def test_fences_use_quartiles_across_all_partitions(spark):
    rows = [
        (
            word_length,
            " ".join(str(word).zfill(word_length) for word in range(20)),
            "en",
            "a",
            None,
        )
        for word_length in range(2, 103)
    ]
    (group,) = compute_adaptive_fences(
        compute_text_counts(make_df_from_tuples(spark, rows, DOCUMENT_SCHEMA)), spread=2
    ).collect()
    assert tuple(group.fences.word_length) == pytest.approx((27 - 100, 77 + 100))
