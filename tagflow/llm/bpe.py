"""Byte-pair encoding and decoding of whole documents, matching the output of the `tokenizers` library."""

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tagflow.llm.batches import (
    get_bytes_and_offsets,
    dictionary_encode_lists,
    sizes_to_offsets,
    iter_row_ranges,
    rebatch_by_text_size,
    iter_text_ranges,
)
from tagflow.llm.corpus import doc_id, valid_utf8_text
from tagflow.llm.pair_index import MergeRules, apply_bpe_merges
from tagflow.llm.pretokens import (
    CODEPOINT_TO_BYTE,
    SPECIAL_TOKEN_MARKER,
    Pretokenizer,
    spelled_bytes,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Bytes of a partition's text processed per pair index. Bounds task memory without affecting token ids.
BLOCK_BYTES = 8 * 2**20
# Token id dtype in the binary `tokens` columns of segments and sequences: little-endian uint32.
TOKEN_TYPE = np.dtype("<u4")

_OUTPUT_CHUNK_SIZE = 2**19


class Vocabulary:
    """A byte-level BPE model loaded from a `tokenizers` JSON file.

    The default file is `word_bpe_49k.json` in `$TOKENIZER_DIR`. It is read on the driver and shipped to the
    executors in the task closure. Its truncation, padding and post-processing settings are ignored.
    Raises ValueError if the file uses other unsupported features that would change the token ids.
    """

    def __init__(self, file: str | None = None) -> None:
        path = (
            Path(file) if file else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        config = json.loads(path.read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        model = config["model"]
        vocab = config["model"]["vocab"]
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        alphabet = [
            chr(codepoint)
            for codepoint in sorted(CODEPOINT_TO_BYTE, key=CODEPOINT_TO_BYTE.get)
        ]
        word_suffix = model.get("end_of_word_suffix") or ""
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._pretokenizer = Pretokenizer(config)
        self._rules = MergeRules(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in merges]
        )
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + word_suffix] for char in alphabet], np.int32
        )
        self._restores_bytes = config["decoder"] is not None
        to_bytes = spelled_bytes if self._restores_bytes else str.encode
        id_to_token = {
            token_id: to_bytes(token)
            for token, token_id in vocab.items()
            if token not in self.special_ids
        }
        id_to_token |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of `texts` in batches. Merges are applied once per distinct pretoken."""
        chunks = self._pretokenizer.chunks(texts)
        pretokens = dictionary_encode_lists(self._pretokenizer.split(chunks.distinct))
        chunk_token_ids = pretokens.expand(self._merge(pretokens.distinct))
        for start, end in iter_text_ranges(texts, _OUTPUT_CHUNK_SIZE):
            yield chunks.rows(start, end).expand(chunk_token_ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. If no decoder is configured, join the raw tokens with spaces."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = sizes_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        valid_tokens = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        if not self._restores_bytes:
            return pc.binary_join(valid_tokens, b" ").cast(pa.string(), safe=False)
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(valid_tokens, b"").to_pylist()
            ]
        )

    def _merge(self, pretokens: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(pretokens)
        symbols = self._byte_ids[data]
        last_byte_indices = offsets[1:] - 1
        symbols[last_byte_indices] = self._last_byte_ids[data[last_byte_indices]]
        merged = apply_bpe_merges(symbols, offsets, self._rules)
        special_tokens = pa.array(
            [SPECIAL_TOKEN_MARKER + token.encode() for token in self.special_ids],
            pa.binary(),
        )
        special_id_lists = pa.array(
            [[token_id] for token_id in self.special_ids.values()], merged.type
        )
        indices = pc.coalesce(
            pc.index_in(pretokens, special_tokens),
            len(special_id_lists) + np.arange(len(merged)),
        )
        return pa.concat_arrays([special_id_lists, merged]).take(indices)


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each document in full and return `doc_id` and `token_ids`. Adds no special tokens and needs no shuffle.

    Null or empty text yields an empty list. A special token's literal string in the text is encoded as that token.
    Returns exactly one row per input row, including rows with null or duplicate ids. Other columns are ignored.
    """
    vocabulary = vocabulary or Vocabulary()
    return select_encoding_inputs(docs).mapInArrow(
        lambda batches: _encode_batches(batches, vocabulary, block_bytes),
        "doc_id long, token_ids array<int>",
    )


def decode_documents(
    encoded_df: DataFrame, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Return `doc_id`, `token_ids` and the decoded `text`, including special tokens.

    Null and unknown token ids are skipped, and a null or empty list decodes to an empty string. Returns one row
    per input row. Other columns are ignored.
    """
    vocabulary = vocabulary or Vocabulary()

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_row_ranges(
                batch["token_ids"].value_lengths().fill_null(0).to_numpy(),
                _OUTPUT_CHUNK_SIZE,
            ):
                rows = batch.slice(start, end - start)
                yield rows.append_column("text", vocabulary.decode(rows["token_ids"]))

    token_ids_df = encoded_df.select(
        doc_id(), col("token_ids").cast("array<int>").alias("token_ids")
    )
    return token_ids_df.mapInArrow(
        decode_batches, "doc_id long, token_ids array<int>, text string"
    )


def select_encoding_inputs(docs: DataFrame) -> DataFrame:
    """Select the `doc_id` and `text` columns required by `iter_tokenized_documents`."""
    return docs.select(doc_id(), valid_utf8_text().alias("text"))


def iter_tokenized_documents(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, eos_id: int
) -> Iterator[list[tuple[int | None, bytes]]]:
    """Yield batches of (doc_id, token bytes) pairs with `eos_id` appended to each document. Runs on executors."""
    for batch in _encode_batches(batches, vocabulary, BLOCK_BYTES):
        ids = batch["token_ids"].values.to_numpy()
        offsets = batch["token_ids"].offsets.to_numpy()
        data = np.insert(ids.astype(TOKEN_TYPE), offsets[1:], eos_id).tobytes()
        byte_offsets = (
            (offsets + np.arange(len(offsets))) * TOKEN_TYPE.itemsize
        ).tolist()
        yield [
            (id_, data[byte_offsets[i] : byte_offsets[i + 1]])
            for i, id_ in enumerate(batch["doc_id"].tolist())
        ]


def _encode_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_text_size(batches, block_bytes):
        row_offset = 0
        for id_lists in vocabulary.encode(block["text"]):
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].slice(row_offset, len(id_lists)),
                    "token_ids": id_lists,
                }
            )
            row_offset += len(id_lists)


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for option in ("single_word", "lstrip", "rstrip", "normalized"):
        unsupported += [
            f"{option} on {token['content']}"
            for token in config["added_tokens"]
            if token[option]
        ]
    if model["type"] != "BPE":
        unsupported.append(f"a {model['type']} model")
    if decoder["type"] != "ByteLevel":
        unsupported.append(f"a {decoder['type']} decoder")
    if unsupported:
        raise ValueError(
            f"the tokenizer file uses what is not supported: {', '.join(unsupported)}"
        )
