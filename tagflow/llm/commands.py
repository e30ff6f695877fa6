"""CLI commands for the corpus operators. Each DataFrame is passed as the path of a Parquet file or directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tagflow.cli import build_parser, run_command
from tagflow.llm import (
    bpe,
    exact_dedup,
    quality_classifier,
    quality_rules,
    simhash,
    toxicity,
)
from tagflow.llm.packing import pack_sequences
from tagflow.llm.sharding import assign_shards
from tagflow.llm.token_shards import write_token_shards
from tagflow.llm.warc import write_warc
from tagflow.llm.warc_reader import read_warc


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Fit a classifier chain on the labelled subset of `docs` and drop documents classified as toxic.

    `labels` has `doc_id`, `toxic` and one column per category. If `categories` is empty, they are inferred by
    clustering.
    """
    chain = toxicity.fit_toxicity_chain(
        docs, labels, categories or toxicity.CLUSTERED_CATEGORIES
    )
    return toxicity.drop_toxic(docs, chain, threshold)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Co-train a classifier on `docs` and the `quality` column of `labels`, and drop low-quality documents."""
    return quality_classifier.drop_low_quality(
        docs, quality_classifier.fit_quality_model(docs, labels), threshold
    )


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode each document as `token_ids` using the BPE model in the `tokenizer` JSON file."""
    return bpe.encode_documents(docs, bpe.Vocabulary(tokenizer))


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Decode the `token_ids` produced by `encode` back into text."""
    return bpe.decode_documents(encoded, bpe.Vocabulary(tokenizer))


def write_training_shards(
    docs: DataFrame,
    path: str,
    key: str,
    tokenizer: str | None = None,
    length: int = 2048,
    end_token: str = "<|endoftext|>",
    id_bytes: int = 2,
) -> None:
    """Pack documents into sequences and write them as binary shards, in an order determined by `key`.

    `end_token` must be one of the tokenizer's special tokens. It terminates each document and pads each sequence.
    """
    vocabulary = bpe.Vocabulary(tokenizer)
    if (eos_id := vocabulary.special_ids.get(end_token)) is None:
        raise ValueError(f"the tokenizer has no special token {end_token}")
    write_token_shards(
        pack_sequences(docs, vocabulary, length, eos_id),
        path,
        key,
        eos_id,
        length,
        id_bytes,
    )


def write_document_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write documents partitioned by shard, balancing shards by byte size and colocating identical texts."""
    assign_shards(docs, shards).write.partitionBy("shard").parquet(path)


COMMANDS = {
    "drop-toxic": drop_toxic,
    "drop-low-quality": drop_low_quality,
    "apply-quality-rules": quality_rules.apply_quality_rules,
    "drop-rule-breakers": quality_rules.drop_rule_breakers,
    "mark-exact-duplicates": exact_dedup.mark_exact_duplicates,
    "drop-exact-duplicates": exact_dedup.drop_exact_duplicates,
    "mark-near-duplicates": simhash.mark_near_duplicates,
    "drop-near-duplicates": simhash.drop_near_duplicates,
    "encode": encode,
    "decode": decode,
    "write-training-shards": write_training_shards,
    "write-document-shards": write_document_shards,
    "write-warc": write_warc,
    "read-warc": read_warc,
}

_READERS = dict.fromkeys(
    ["docs", "labels", "pages", "encoded"], lambda spark, path: spark.read.parquet(path)
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser(
        "tagflow.llm", "Prepare a corpus for training a language model.", COMMANDS
    )
    run_command(COMMANDS, parser.parse_args(argv), _READERS)
