"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, lit, lower, lpad, sha2, size

from tagflow.llm.bpe import Vocabulary, decode_documents, encode_documents
from tagflow.llm.corpus import load_documents, load_labels, load_pages, text_or_empty
from tagflow.llm.exact_dedup import mark_exact_duplicates
from tagflow.llm.packing import pack_documents
from tagflow.llm.quality_classifier import fit_quality_model, score_quality
from tagflow.llm.quality_rules import apply_quality_rules
from tagflow.llm.sharding import assign_shards
from tagflow.llm.simhash import mark_near_duplicates
from tagflow.llm.token_shards import (
    split_into_sequences,
    read_shard_index,
    read_token_shards,
    write_token_shards,
)
from tagflow.llm.toxicity import fit_toxicity_chain, score_toxicity
from tagflow.llm.warc import read_pages, write_warc
from tagflow.sources.scratch import new_scratch_path


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    ids_crc32 = crc32("tokens").alias("ids_crc32")
    pieces = pack_documents(load_documents(spark, data_dir))
    return pieces.select(
        "doc_id", "start", "length", ids_crc32, "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return mark_exact_duplicates(load_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the quality rules for its language and source."""
    return apply_quality_rules(load_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier co-trained on the labels and the corpus."""
    docs = load_documents(spark, data_dir)
    return score_quality(docs, fit_quality_model(docs, load_labels(spark, data_dir)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier chain fitted on the labels."""
    docs = load_documents(spark, data_dir)
    return score_toxicity(docs, fit_toxicity_chain(docs, load_labels(spark, data_dir)))


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled binary shards and return each slot with a checksum of its stored tokens."""
    vocabulary = Vocabulary()
    output_dir = new_scratch_path(spark, "token-shards")
    eos_id = vocabulary.special_ids["<|endoftext|>"]
    sequences = split_into_sequences(
        load_documents(spark, data_dir), vocabulary, eos_id
    )
    write_token_shards(sequences, output_dir, key="epoch 1", pad_id=eos_id)
    checksums = (
        read_token_shards(spark, output_dir)
        .withColumn("ids_crc32", crc32("tokens"))
        .drop("tokens")
    )
    # Force a sort-merge join: Spark only knows the shard count, so it would underestimate this side and broadcast it.
    return checksums.hint("merge").join(read_shard_index(spark, output_dir), "slot")


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return hashes of its token ids and decoded text."""
    vocabulary = Vocabulary()
    return decode_documents(
        encode_documents(load_documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files, read them back and return the record metadata."""
    output_dir = new_scratch_path(spark, "warc")
    write_warc(load_pages(spark, data_dir), output_dir)
    return read_pages(spark, output_dir).drop("url", "html")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size."""
    return assign_shards(load_documents(spark, data_dir), shards=8).select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and its near-duplicate cluster."""
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return mark_near_duplicates(load_documents(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )
