"""Pipeline from raw documents to packed training sequences: two filters, two deduplication stages, and packing.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents` and `labels` tables. Every stage
except the last returns a subset of its input rows, with values and schema unchanged. Null text is treated as
empty, rows with null or duplicate ids get no special handling, and empty input produces empty output. See each
operator's docstring for details.
"""

import argparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tagflow.llm.corpus import load_documents, load_labels
from tagflow.llm.exact_dedup import drop_exact_duplicates
from tagflow.llm.packing import pack_documents
from tagflow.llm.quality_classifier import drop_low_quality, fit_quality_model
from tagflow.llm.simhash import drop_near_duplicates
from tagflow.llm.toxicity import drop_toxic, fit_toxicity_chain
from tagflow.sources.paths import StoragePath
from tagflow.sources.scratch import new_scratch_path, scratch_scope

# Name of the metadata file in each stage's output that records the input directory.
_SOURCE_ID_COLUMN = "_origin"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier chain on the labelled subset of `docs` and drop documents classified as toxic."""
    return drop_toxic(docs, fit_toxicity_chain(docs, load_labels(spark, sf_dir)))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Co-train a classifier on `docs` and their labels, and drop documents classified as low quality."""
    return drop_low_quality(docs, fit_quality_model(docs, load_labels(spark, sf_dir)))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id per group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment with its token ids and their checksum."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("tokens"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", remove_low_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage's output is written to Parquet and read back by the next."""
    *_, packed_df = run_stages(
        spark, sf_dir, new_scratch_path(spark, "pipeline")
    ).values()
    return packed_df


def run_stages(spark: SparkSession, sf_dir: str, folder: str) -> dict[str, DataFrame]:
    """Run all stages and return their outputs by name. Outputs are stored in `folder` as `1-toxicity`, etc.

    Each output is committed with a single rename once fully written, and completed stages are skipped, so
    repeating the call resumes an interrupted run as long as the input tables have not changed. Raises ValueError
    if an existing output was built from a different `sf_dir`. Scratch tables are cleaned up after each stage.
    """
    root = StoragePath(spark, folder)
    input_dir = StoragePath(spark, sf_dir).qualified()
    docs, results = load_documents(spark, sf_dir), {}
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        output_path = root / f"{stage_number}-{name}"
        if not output_path.exists():
            staging_path = root / f"_draft-{uuid4().hex}"
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(str(staging_path))
            (staging_path / _SOURCE_ID_COLUMN).write_text(input_dir)
            staging_path.move_to(output_path)
        elif (
            recorded_input_dir := (output_path / _SOURCE_ID_COLUMN).read_text()
        ) != input_dir:
            raise ValueError(
                f"{output_path} was made from {recorded_input_dir}, not from {input_dir}"
            )
        docs = results[name] = spark.read.parquet(str(output_path))
    return results


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "out",
        help="a new folder for the results of all stages, or that of a stopped run",
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    for name, result in run_stages(spark, args.tables, args.out).items():
        print(f"{name}: {result.count():,} rows")


if __name__ == "__main__":
    main()
