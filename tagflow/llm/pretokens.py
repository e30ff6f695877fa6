"""Split texts into pretokens: the normalised byte spans within which a tokenizer applies BPE merges."""

import json
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tagflow.llm.batches import Interned, split_words, iter_text_ranges

# Prefix that marks a pretoken as a special token. This byte never occurs in valid UTF-8.
SPECIAL_TOKEN_MARKER = b"\xff"

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and all other bytes to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES]
CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_NON_PRINTABLE_BYTES, 0x100)
)

# Config that identifies tokenizers that operate on lowercase words and drop all whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_PRETOKEN_LISTS = pa.list_(pa.binary())
_BYTES_PER_BATCH = 2**18


def spelled_bytes(spelling: str) -> bytes:
    """Decode a byte-level vocabulary string to its raw bytes."""
    return spelling.translate(CODEPOINT_TO_BYTE).encode("latin-1")


class Pretokenizer:
    """Applies the tokenizer steps that precede merging: special token handling, normalisation and splitting."""

    def __init__(self, config: dict) -> None:
        pre_tokenizer = config["pre_tokenizer"] or {}
        steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        if not any(step.get("type") == "ByteLevel" for step in steps):
            raise ValueError("only byte-level tokenizers are supported")
        normalizers = (config["normalizer"] or {}).get("normalizers")
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        config_without_merges = config | {
            "model": {"type": "BPE", "vocab": {}, "merges": []}
        }
        self._library = Tokenizer.from_str(json.dumps(config_without_merges))
        self._specials = [
            regex.escape(special_token) for special_token in special_tokens
        ]
        self._by_words = (
            normalizers == _WORD_NORMALIZERS
            and steps == _WORD_PRE_TOKENIZERS
            and not regex.search(r"\s", "".join(special_tokens))
        )

    def chunks(self, texts: pa.Array) -> Interned:
        """Return independently encodable chunks: words if the tokenizer drops whitespace, otherwise whole texts."""
        if self._by_words:
            return split_words(texts)
        return Interned(texts, np.arange(len(texts)), np.arange(len(texts) + 1))

    def split(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into pretokens."""
        split_fn = self._split_words if self._by_words else self._split_by_library
        batches = [
            split_fn(chunks[start:end])
            for start, end in iter_text_ranges(chunks, _BYTES_PER_BATCH)
        ]
        return pa.chunked_array(batches, _PRETOKEN_LISTS).combine_chunks()

    def _split_words(self, words: pa.Array) -> pa.ListArray:
        """Split all words in one regex pass, which is several times faster than calling `tokenizers` per word.

        Falls back to `tokenizers` for words containing a special token or a character newer than Unicode 3.2,
        where its Unicode tables may differ from Python's.
        """
        joined_words = "\n".join(words.to_numpy(zero_copy_only=False))
        # The tokenizer lowercases one character at a time, so a sigma never takes its word-final form.
        normalized = (
            unicodedata.normalize("NFC", f"\n{joined_words}\n")
            .replace("Σ", "σ")
            .lower()
        )
        matches = pa.array(
            regex.findall(rf"\n|{_WORD_PATTERN}", normalized), pa.binary()
        )
        is_separator = pc.equal(matches, b"\n").to_numpy(zero_copy_only=False)
        offsets = np.flatnonzero(is_separator) - np.arange(len(words) + 1)
        pretokens = pa.ListArray.from_arrays(offsets, matches.filter(~is_separator))
        code_points = np.frombuffer(joined_words.encode("utf-32-le"), "<u4")
        characters = map(chr, np.unique(code_points[code_points > 0xFF]))
        fallback_patterns = self._specials + [
            char for char in characters if unicodedata.ucd_3_2_0.category(char) == "Cn"
        ]
        if not fallback_patterns:
            return pretokens
        fallback_indices = pc.indices_nonzero(
            pc.match_substring_regex(words, "|".join(fallback_patterns))
        ).to_numpy()
        take_indices = np.arange(len(words))
        take_indices[fallback_indices] = len(words) + np.arange(len(fallback_indices))
        return pa.concat_arrays(
            [pretokens, self._split_by_library(words.take(fallback_indices))]
        ).take(take_indices)

    def _split_by_library(self, chunks: pa.Array) -> pa.ListArray:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        special_token_pattern = regex.compile(f"({'|'.join(self._specials) or '(?!)'})")

        def pretokenize(chunk: str) -> list[bytes]:
            pretokens = []
            for i, part in enumerate(special_token_pattern.split(chunk)):
                if i % 2:
                    pretokens.append(SPECIAL_TOKEN_MARKER + part.encode())
                elif part:
                    normalized = (
                        normalizer.normalize_str(part)
                        if normalizer is not None
                        else part
                    )
                    pretokens += [
                        spelled_bytes(piece)
                        for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
                    ]
            return pretokens

        return pa.array(
            [pretokenize(chunk) for chunk in chunks.to_pylist()], _PRETOKEN_LISTS
        )
