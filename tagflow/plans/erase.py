"""Erase authors from landing and delivery, for example to fulfil right-to-be-forgotten requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from tagflow.operators.joins import join_skewed
from tagflow.plans import summaries
from tagflow.plans.upkeep import open_for_update
from tagflow.schemas import LANDING, PORTUGUESE_NAMES
from tagflow.sources.catalog import read_with_merged_schema, publish, read_published
from tagflow.sources.folder import FILE_COLUMN, ParquetFolder, iter_file_batches
from tagflow.sources.paths import StoragePath
from tagflow.sources.scratch import materialize
from tagflow.sources.zones import (
    coalesce_to_english_columns,
    scan_landing,
    build_bilingual_schema,
)


def erase_authors(
    authors: DataFrame, landing: str, delivery: str, table: str, discarded: str
) -> DataFrame:
    """Delete all rows whose `user_id` is in `authors` from landing, delivery and the published table.

    Landing is processed first so that a later delivery cannot restore the rows. Only affected files are rewritten,
    and landing files keep their paths so incremental delivery does not reprocess them. Rerun the same command
    to resume an interrupted erasure. Null, duplicate and unknown ids are ignored.

    Replaced files, including those retired by earlier jobs, are moved from both folders to `discarded` on the
    same file system. They still contain the rows: **the erasure is complete only once you delete that folder.**

    Returns the row counts before and after, and the remaining author and character counts, per `zone` and hashtag.
    """
    spark = authors.sparkSession
    for zone in (landing, delivery):
        if f"{StoragePath(spark, discarded).qualified()}/".startswith(
            f"{StoragePath(spark, zone).qualified()}/"
        ):
            raise ValueError(f"the folder for discarded files must lie outside {zone}")
    publish(spark, table, delivery)

    def read_zones() -> dict[str, DataFrame]:
        return {
            "landing": scan_landing(spark, landing),
            "delivery": read_published(spark, table),
        }

    before = {
        name: materialize(summaries.count_rows_by_hashtag(df))
        for name, df in read_zones().items()
    }
    author_ids = materialize(
        authors.select("user_id")
        .dropna()
        .distinct()
        .withColumn("_is_listed", lit(True))
    )
    _erase_from_landing(author_ids, landing, discarded)
    _erase_from_delivery(author_ids, delivery, discarded)
    publish(spark, table, delivery)
    reports = {
        name: summaries.join_hashtag_counts(
            before[name].toDF("hashtag", "rows_before"),
            summaries.summarise_contents(df),
        )
        for name, df in read_zones().items()
    }
    return summaries.union_with_labels("zone", **reports).withColumnRenamed(
        "row_count", "rows_after"
    )


def _erase_from_landing(author_ids: DataFrame, landing: str, discarded: str) -> None:
    spark, schema = author_ids.sparkSession, None
    folder = ParquetFolder(spark, landing)
    for files in iter_file_batches(
        _find_files_with_authors(
            author_ids,
            coalesce_to_english_columns(
                folder.read_for_update(build_bilingual_schema(LANDING))
            ),
        )
    ):
        schema = schema or read_with_merged_schema(spark, landing).schema
        folder.rewrite_files(
            _exclude_authors(author_ids, folder.read_files(files, schema)), files
        )
    folder.hand_over_leftovers(f"{discarded}/landing")


def _erase_from_delivery(author_ids: DataFrame, delivery: str, discarded: str) -> None:
    folder, schema = open_for_update(author_ids.sparkSession, delivery)
    with folder.series_of_changes():
        for files in iter_file_batches(
            _find_files_with_authors(author_ids, folder.read_for_update(schema))
        ):
            folder.replace_files(
                _exclude_authors(author_ids, folder.read_files(files, schema)), files
            )
    folder.hand_over_leftovers(f"{discarded}/delivery")


def _find_files_with_authors(author_ids: DataFrame, df: DataFrame) -> DataFrame:
    return df.select("user_id", FILE_COLUMN).distinct().join(author_ids, "user_id")


def _exclude_authors(author_ids: DataFrame, df: DataFrame) -> DataFrame:
    """Filter out the given authors' rows. Rows are counted per author first so the join can handle skewed keys."""
    author_id = coalesce(
        *(
            name
            for name in ("user_id", PORTUGUESE_NAMES["user_id"])
            if name in df.columns
        )
    )
    keyed = df.withColumn("_author", author_id)
    author_counts = keyed.groupBy("_author").agg(count("*").alias("_rows"))
    author_flags = author_counts.join(
        author_ids.withColumnRenamed("user_id", "_author"), "_author", "left"
    )
    return (
        join_skewed(keyed, author_flags, "_author", "_rows")
        .filter(col("_is_listed").isNull())
        .select(*df.columns)
    )
