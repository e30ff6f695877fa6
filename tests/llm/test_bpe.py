"""Test BPE encoding and decoding against the `tokenizers` library."""

import json
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tagflow.llm.bpe import Vocabulary, decode_documents, encode_documents
from tagflow.llm.pair_index import MergeRules
from tests.llm.corpus import (
    make_corpus,
    encode_with_reference_tokenizer,
    tokenizer_file,
)
from tests.rows import records, make_df_from_tuples

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_tokenizer(spark, texts, name):
    vocabulary = Vocabulary(tokenizer_file(name))
    reference = Tokenizer.from_file(tokenizer_file(name))
    encoded = encode_documents(make_corpus(spark, texts), vocabulary, block_bytes=500)
    decoded = decode_documents(encoded, vocabulary).collect()
    assert Counter(
        (row.doc_id, tuple(row.token_ids), row.text) for row in decoded
    ) == Counter(
        (doc_id, tuple(ids), reference.decode(ids, skip_special_tokens=False))
        for (doc_id, _), ids in zip(
            texts,
            encode_with_reference_tokenizer([text for _, text in texts], name),
            strict=True,
        )
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_matches_reference_on_repeated_symbols_and_unicode(name):
    rng = Random(0)
    characters = [
        chr(code_point)
        for code_point in [
            *range(0x3100),
            *range(0xA600, 0xA800),
            *range(0xE000, 0x1FFFF, 7),
        ]
    ]
    texts = [f"a{character}b {character}́!1" for character in characters]
    texts += [
        "".join(rng.choices("aaaabel!!!. '", k=rng.randrange(40))) for _ in range(2_000)
    ]
    actual = [
        ids
        for batch in Vocabulary(tokenizer_file(name)).encode(pa.array(texts))
        for ids in batch.to_pylist()
    ]
    assert actual == encode_with_reference_tokenizer(texts, name)


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    encoded = make_df_from_tuples(
        spark,
        [(1, None), (2, []), (3, [0, None, -1, 10**6, 1])],
        "doc_id long, token_ids array<int>",
    )
    decoded = records(decode_documents(encoded, vocabulary).orderBy("doc_id"))
    assert [row["text"] for row in decoded] == ["", "", '! "']


def test_rejects_unsupported_tokenizer_models(tmp_path):
    config = json.loads(Path(tokenizer_file()).read_text(encoding="utf-8"))
    config["model"]["ignore_merges"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="ignore_merges"):
        Vocabulary(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="after the merges"):
        MergeRules([(3, 2, 4), (0, 1, 3)])
