"""Small synthetic corpora for the tests."""

import os
import re
from pathlib import Path
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.rows import make_df_from_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    *"row word bits text_sha256 keeper kept identity fingerprint count group words tokens start length".split(),
    *"features text_key fold targets toxic quality scores size shard slot position task row_no _task _hot a.b".split(),
]

_SYLLABLES = "ba de ki lo mu na pe ri so tu va ze".split()


def generate_text(seed: int, words: int = 60) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )


EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "Word"),
    (5, "wORD"),
    (6, "É a b İ ΟΔΟΣ é 🙂 日本語 \x00\x1f it's 1234"),
    (7, "é A B İ ΟΔΟΣ É 🙂 日本語 \x00\x1f IT'S 1234"),
    (8, "É A B İ ΟΔΟΣ É 🙂 日本語 \x00\x1f IT'S 1234"),
    (9, "one<|endoftext|>two <|startoftext|> <|ENDOFTEXT|> #*$%&|"),
    (10, generate_text(10, words=30_000)),
    (11, "a" * 5_001),
    (12, generate_text(12)),
    (12, generate_text(12)),
    (13, generate_text(13)),
    (13, generate_text(14)),
    (None, generate_text(13)),
    (None, generate_text(15)),
    (None, None),
    (-(2**63), "two words"),
    (2**63 - 1, "two words"),
]


def make_corpus(
    spark: SparkSession, texts: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a three-partition documents DataFrame with some null metadata and extra columns with conflicting names."""
    rows = [
        (
            doc_id,
            text,
            *(
                (None, None, None)
                if i % 5 == 4
                else ("en", f"site{i % 2}", len(text or ""))
            ),
        )
        for i, (doc_id, text) in enumerate(texts)
    ]
    return (
        make_df_from_tuples(spark, rows, DOCUMENT_SCHEMA)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
        .coalesce(3)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def encode_with_reference_tokenizer(
    texts: list[str | None], name: str = "word_bpe_49k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
