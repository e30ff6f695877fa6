"""Delivery folder maintenance: compaction, repair and reconciliation against landing.

The data can be heavily skewed towards one hashtag, so each job rewrites only the affected files.
"""

from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    greatest,
    lit,
    size,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tagflow.functions.dates import next_month
from tagflow.functions.text import fingerprint
from tagflow.operators.flatten import add_calendar_columns
from tagflow.operators.running import add_row_index
from tagflow.plans.summaries import (
    summarise_partitions,
    count_rows_by_hashtag,
    join_hashtag_counts,
)
from tagflow.schemas import FLAT_POST, LANDING
from tagflow.sources.catalog import infer_delivery_schema, publish, read_published
from tagflow.sources.folder import (
    FILE_COLUMN,
    FILES_PER_COMMIT,
    ParquetFolder,
    list_source_files,
    is_first_row_of_file,
    repartition_evenly_by_key,
)
from tagflow.sources.scratch import materialize
from tagflow.sources.zones import get_delivery_folder, scan_delivery, scan_landing

TARGET_FILE_BYTES = 128 * 2**20

# Compaction skips files that are at least this fraction of the target size.
_MIN_FILL_RATIO = 0.75


def compact(
    spark: SparkSession,
    delivery: str,
    target_bytes: int = TARGET_FILE_BYTES,
    files_per_change: int = FILES_PER_COMMIT,
) -> None:
    """Compact each hashtag's small files into files of the target size, leaving the rows unchanged.

    Spark lists the small files and splits them into batches of `files_per_change`, which are compacted
    sequentially. Each output file is written by its own task, so a large hashtag is spread over many tasks.
    """
    folder, schema = open_for_update(spark, delivery)
    with folder.series_of_changes():
        _compact_small_files(folder, schema, target_bytes, files_per_change)


def compact_with_report(spark: SparkSession, delivery: str) -> DataFrame:
    """Compact the delivery folder and return per-hashtag statistics, with file counts before and after."""
    folder, schema = open_for_update(spark, delivery)
    before_df = materialize(
        _count_files_per_hashtag(folder.read_for_update(schema), "files_before")
    )
    compact(spark, delivery)
    after_df = summarise_partitions(scan_delivery(spark, delivery)).withColumnRenamed(
        "files", "files_after"
    )
    return join_hashtag_counts(after_df, before_df).select(
        "hashtag",
        "row_count",
        "author_count",
        "text_chars",
        "files_before",
        "files_after",
    )


def take_over_delivery(
    spark: SparkSession,
    landing: str,
    delivery: str,
    table: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Publish, compact and reconcile an existing delivery folder in place, preserving its naming.

    Returns, for each hashtag in landing, the table's row counts before and after compaction, the reconciliation
    counts and the final file count. A folder with an unknown layout is rejected before anything is modified.
    """

    def count_table_rows(output_col: str) -> DataFrame:
        return count_rows_by_hashtag(read_published(spark, table)).withColumnRenamed(
            "row_count", output_col
        )

    publish(spark, table, delivery)
    published_counts = materialize(count_table_rows("published_rows"))
    compact(spark, delivery, target_bytes)
    reconciliation = reconcile(spark, landing, delivery).drop("delivered_rows")
    file_counts = _count_files_per_hashtag(
        scan_delivery(spark, delivery), "files_after"
    )
    return join_hashtag_counts(
        published_counts,
        count_table_rows("compacted_rows"),
        reconciliation,
        file_counts,
    ).filter("landing_rows > 0")


def redeliver_month(
    spark: SparkSession, landing: str, delivery: str, hashtag: str, month: date
) -> None:
    """Overwrite the delivered rows for one upper-case hashtag and month with the rows from landing.

    Rows from other months in the rewritten files are preserved. No other files are modified.
    """
    created_date = col("created_date")
    in_month = (created_date >= month.replace(day=1)) & (
        created_date < next_month(month)
    )
    is_target_row = (col("hashtag") == hashtag) & in_month
    landed = scan_landing(spark, landing).filter(is_target_row)
    folder, schema = open_for_update(spark, delivery)
    affected_files = list_source_files(
        folder.read_for_update(schema).filter(
            col("hashtag").eqNullSafe(hashtag or None) & in_month
        )
    )
    retained_rows = folder.read_files(affected_files, schema).filter(
        created_date.isNull() | ~in_month
    )
    folder.replace_files(
        retained_rows.unionByName(
            add_calendar_columns(landed), allowMissingColumns=True
        ),
        affected_files,
    )


def reconcile(spark: SparkSession, landing: str, delivery: str) -> DataFrame:
    """Count missing and surplus delivery rows per hashtag, comparing landing and delivery as multisets.

    Rows are compared by a fingerprint of all their columns to avoid shuffling the text from either folder.
    """
    landed = scan_landing(spark, landing).withColumn("is_landed", lit(True))
    delivered = scan_delivery(spark, delivery).select(
        *LANDING.names, lit(False).alias("is_landed")
    )
    # An empty hashtag is read back from delivery as null.
    hashtag = coalesce("hashtag", lit("")).alias("hashtag")
    fingerprint_counts = (
        landed.unionByName(delivered)
        .groupBy(hashtag, fingerprint(to_json(struct(*FLAT_POST.names))))
        .agg(
            count_if("is_landed").alias("landed"),
            count_if(~col("is_landed")).alias("delivered"),
        )
    )
    count_diff = col("landed") - col("delivered")
    return fingerprint_counts.groupBy("hashtag").agg(
        F.sum("landed").alias("landing_rows"),
        F.sum("delivered").alias("delivered_rows"),
        F.sum(greatest(count_diff, lit(0))).alias("missing_rows"),
        F.sum(greatest(-count_diff, lit(0))).alias("surplus_rows"),
    )


def open_for_update(
    spark: SparkSession, delivery: str
) -> tuple[ParquetFolder, StructType]:
    """Recover a delivery folder and return it with its files' merged schema, so rewrites drop no columns."""
    folder = get_delivery_folder(spark, delivery)
    folder.recover()
    return folder, infer_delivery_schema(spark, delivery)


def _compact_small_files(
    folder: ParquetFolder, schema: StructType, target_bytes: int, files_per_change: int
) -> None:
    hashtag = coalesce("hashtag", lit(""))
    file_size = col("_metadata.file_size")
    small_files = folder.read_for_update(schema).filter(
        (file_size < int(target_bytes * _MIN_FILL_RATIO)) & is_first_row_of_file()
    )
    file_listing = materialize(
        small_files.select(
            hashtag.alias("hashtag"), FILE_COLUMN, file_size.alias("size")
        )
    )
    indexed_files, small_file_count = add_row_index(
        file_listing.orderBy(FILE_COLUMN), "file_no"
    )
    compaction_plan = (
        indexed_files.groupBy(
            floor(col("file_no") / files_per_change).alias("change"), "hashtag"
        )
        .agg(
            collect_list(FILE_COLUMN).alias("old_files"),
            ceil(F.sum("size") / target_bytes).alias("new_files"),
        )
        .filter(col("new_files") < size("old_files"))
        .orderBy("change")
    )
    has_compacted = False
    for _, batch in groupby(compaction_plan.toLocalIterator(), lambda row: row.change):
        _, hashtags, file_groups, output_file_counts = zip(*batch, strict=True)
        input_files = [file for group in file_groups for file in group]
        partition_counts = dict(zip(hashtags, output_file_counts, strict=True))
        folder.replace_files(
            repartition_evenly_by_key(
                folder.read_files(input_files, schema), hashtag, partition_counts
            ),
            input_files,
        )
        has_compacted = True
    # A hashtag that spans several batches is left with a small file from each, so run another pass.
    if has_compacted and small_file_count > files_per_change:
        _compact_small_files(folder, schema, target_bytes, files_per_change)


def _count_files_per_hashtag(scan_df: DataFrame, output_col: str) -> DataFrame:
    return scan_df.groupBy("hashtag").agg(
        count_if(is_first_row_of_file()).alias(output_col)
    )
