"""Test the command-line interface for the corpus operators."""

import pytest

from tagflow.llm.commands import COMMANDS, main
from tagflow.llm.token_shards import stream_sequences
from tests.llm.corpus import (
    make_corpus,
    encode_with_reference_tokenizer,
    generate_text,
    tokenizer_file,
)
from tests.rows import to_multiset, make_df_from_tuples

TEXTS = [(1, "One text"), (2, "one TEXT"), (3, "and a longer one")]


@pytest.fixture
def docs(spark, tmp_path):
    make_corpus(spark, TEXTS).write.parquet(f"{tmp_path}/docs")
    return tmp_path / "docs"


def run(*arguments, **options):
    main(
        [
            *arguments,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_every_command_has_help(capsys):
    for arguments in [[], *([name] for name in COMMANDS)]:
        with pytest.raises(SystemExit, match="0"):
            main([*arguments, "--help"])
        assert " ".join(["usage: tagflow.llm", *arguments]) in capsys.readouterr().out


def test_deduplicates_and_writes_training_shards(docs, vocabulary, tmp_path):
    run("drop-exact-duplicates", docs=docs, out=tmp_path / "unique")
    run(
        "write-training-shards",
        docs=tmp_path / "unique",
        path=tmp_path / "shards",
        key="epoch 1",
        length=9,
    )
    long_text_ids, short_text_ids = encode_with_reference_tokenizer(
        ["and a longer one", "one text"]
    )
    end_id = vocabulary.special_ids["<|endoftext|>"]
    (batch,) = stream_sequences(f"{tmp_path}/shards")
    assert batch.tolist() == [[*long_text_ids, end_id, *short_text_ids, end_id, end_id]]


def test_encode_decode_round_trip(spark, docs, tmp_path):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    run("encode", docs=docs, tokenizer=tokenizer_path, out=tmp_path / "ids")
    run(
        "decode",
        encoded=tmp_path / "ids",
        tokenizer=tokenizer_path,
        out=tmp_path / "texts",
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/texts"), "doc_id", "text"
    ) == dict.fromkeys(TEXTS, 1)


def test_drops_toxic_documents_and_writes_document_shards(spark, tmp_path):
    docs_path, labels_path, clean_path, shards_path = (
        str(tmp_path / name) for name in ("docs", "labels", "clean", "shards")
    )
    # The insult is a made-up word.
    make_corpus(
        spark,
        [
            (doc_id, generate_text(doc_id) + " grumfox" * (doc_id < 30))
            for doc_id in range(120)
        ],
    ).write.parquet(docs_path)
    make_df_from_tuples(
        spark,
        [(doc_id, int(doc_id < 30)) for doc_id in range(5, 115)],
        "doc_id long, toxic int",
    ).write.parquet(labels_path)
    run("drop-toxic", docs=docs_path, labels=labels_path, out=clean_path)
    run("write-document-shards", docs=clean_path, path=shards_path, shards=2)
    assert to_multiset(spark.read.parquet(shards_path), "doc_id") == {
        (doc_id,): 1 for doc_id in range(30, 120)
    }
    assert set(to_multiset(spark.read.parquet(shards_path), "shard")) == {(0,), (1,)}


@pytest.mark.parametrize(
    ("flags", "pattern"), [([], "*.warc.gz"), (["--no-compress"], "*.warc")]
)
def test_write_warc_compresses_unless_disabled(spark, tmp_path, flags, pattern):
    pages = make_df_from_tuples(
        spark,
        [(1, "https://example.org/", "<p>hi</p>")],
        "page_id long, url string, html string",
    )
    pages.write.parquet(f"{tmp_path}/pages")
    run("write-warc", *flags, pages=tmp_path / "pages", path=tmp_path / "warc")
    run("read-warc", path=tmp_path / "warc" / pattern, out=tmp_path / "records")
    assert [
        row.payload for row in spark.read.parquet(f"{tmp_path}/records").collect()
    ] == [b"<p>hi</p>"]
