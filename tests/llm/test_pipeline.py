"""Test the corpus pipeline on injected bad documents and edge cases, and verify the built-in queries' digests."""

import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from tagflow.llm import queries
from tagflow.llm.corpus import load_documents
from tagflow.sources.scratch import materialize
from tests.comparison import assert_query_matches
from tests.faults import InjectedFailure, stop_at_move
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    encode_with_reference_tokenizer,
    generate_text,
)
from tests.rows import to_multiset, list_data_files, make_df_from_tuples

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


def test_each_stage_drops_its_injected_documents_and_keeps_clean_ones(spark, tmp_path):
    # The insult and the spam text are synthetic.
    clean = [
        (doc_id, generate_text(doc_id, words=40 + doc_id % 200))
        for doc_id in range(1_000, 1_200)
    ]
    clean += [(1_200, generate_text(1_200, words=200))]
    injected = [
        [
            (doc_id, f"{generate_text(doc_id)} grumfox")
            for doc_id in range(2_000, 2_040)
        ],
        [(doc_id, f"BUY{doc_id}!!! " * 80) for doc_id in range(3_000, 3_040)],
        [(500, clean[0][1].capitalize())],
        [(5_000, clean[-1][1].replace(" ", "\t", 1))],
    ]
    label_rows = [
        (doc_id, int(doc_id < 3_000), int(doc_id // 1_000 == 2))
        for doc_id, _ in clean + injected[0] + injected[1]
    ]
    make_df_from_tuples(spark, label_rows[::2], LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = make_corpus(
        spark, clean + EDGE_CASE_TEXTS + [row for cases in injected for row in cases]
    )

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), cases in zip(filter_stages, injected, strict=True):
        input_docs, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_docs.dtypes
        assert to_multiset(docs) <= to_multiset(input_docs)
        removed_ids = {
            doc_id for doc_id, *_ in to_multiset(input_docs) - to_multiset(docs)
        } - {doc_id for doc_id, _ in EDGE_CASE_TEXTS}
        assert removed_ids == {doc_id for doc_id, _ in cases}, name
    assert to_multiset(
        pack(spark, docs, str(tmp_path)).where("start = 0"), "doc_id"
    ) == to_multiset(docs, "doc_id")


def test_empty_tables_produce_empty_output(spark, tmp_path):
    make_corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df_from_tuples(spark, [], LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[2::2])
    input_dir, other_input_dir, output_dir = (
        str(tmp_path / name) for name in ("tables", "other", "out")
    )
    for data_dir in (input_dir, other_input_dir):
        make_corpus(spark, [(1, "a text"), (2, "A text"), (3, None)]).write.parquet(
            f"{data_dir}/documents.parquet"
        )
    with pytest.raises(InjectedFailure), stop_at_move(1):
        corpus_pipeline.run_stages(spark, input_dir, output_dir)
    committed_files = list_data_files(f"{output_dir}/1-exact_dedup")

    results = corpus_pipeline.run_stages(spark, input_dir, output_dir)
    assert (
        to_multiset(results["exact_dedup"], "doc_id")
        == to_multiset(results["packing"], "doc_id")
        == {(2,): 1, (3,): 1}
    )
    assert (
        committed_files
        and list_data_files(f"{output_dir}/1-exact_dedup") == committed_files
    )
    with pytest.raises(ValueError, match="was made from"):
        corpus_pipeline.run_stages(spark, other_input_dir, output_dir)


def test_exact_duplicates_match_reference_sql(spark, small_dir, sample_dir):
    assert_query_matches(spark, queries.exact_duplicates, [small_dir, sample_dir])


@pytest.mark.parametrize("query", [queries.exact_duplicates, queries.quality_verdicts])
def test_quality_rules_and_exact_dedup_run_entirely_in_jvm(
    spark, small_dir, capsys, query
):
    query(spark, small_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|CartesianProduct|NestedLoop",
        capsys.readouterr().out,
    )


def test_token_and_text_digests_match_reference(spark, small_dir):
    texts = dict(load_documents(spark, small_dir).select("doc_id", "text").collect())
    ids_by_doc = dict(
        zip(texts, encode_with_reference_tokenizer(list(texts.values())), strict=True)
    )
    digests = {
        (doc_id, len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest()): 1
        for doc_id, ids in ids_by_doc.items()
    }
    assert (
        to_multiset(
            queries.bpe_digests(spark, small_dir), "doc_id", "n_tokens", "ids_sha256"
        )
        == digests
    )
    pieces = queries.packed_pieces(spark, small_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == crc32(
            np.array([*ids_by_doc[piece.doc_id], 1], "<u4")[piece.start :][
                : piece.length
            ]
        )
    total_tokens = sum(len(ids) + 1 for ids in ids_by_doc.values())
    assert (
        sum(piece.length for piece in pieces)
        == total_tokens
        > 0.98 * 2048 * len({piece.sequence_id for piece in pieces})
    )
    assert (
        sum(row.n_tokens for row in queries.training_order(spark, small_dir).collect())
        == total_tokens
    )
    checksums = Counter(
        (doc_id, crc32(text.encode())) for doc_id, text in texts.items()
    )
    assert (
        to_multiset(queries.balanced_shards(spark, small_dir), "doc_id", "text_crc32")
        == checksums
    )
    marked = queries.near_duplicates(spark, small_dir).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in marked)
