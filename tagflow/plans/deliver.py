"""The deliver stage: add calendar columns to landing rows and write them partitioned by hashtag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, nullif, struct

from tagflow.operators.flatten import add_calendar_columns
from tagflow.schemas import FLAT_POST, KEYED_DELIVERY
from tagflow.sources.keyed_table import KeyedTable
from tagflow.sources.zones import scan_landing, write_delivery


def delivery_job(
    spark: SparkSession,
    landing: str,
    delivery: str,
    mode: str = "append",
    files: int | None = None,
) -> None:
    """Write all landing rows to the delivery folder.

    "append" keeps earlier deliveries, so rerunning on the same landing data duplicates the rows. "overwrite"
    rebuilds the folder. Use `streaming.delivery.incremental_delivery` to process only new files.
    """
    write_delivery(
        add_calendar_columns(scan_landing(spark, landing)), delivery, mode, files
    )


def get_keyed_delivery_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a delivery table with one current row per post and hashtag."""
    key_cols = ["post_id", "hashtag"]
    return KeyedTable(
        spark,
        path,
        KEYED_DELIVERY,
        key_cols,
        partition_by="hashtag",
        grows_along="post_id",
    )


def merge_keyed_batch(keyed: DataFrame, delivery: str) -> None:
    """Upsert landing rows with `post_id` and `run_date` into a keyed delivery table, keeping the latest run's row.

    Ties are broken by the greatest column values, so the merge is idempotent and independent of batch order.
    """
    table = get_keyed_delivery_table(keyed.sparkSession, delivery)
    # An empty partition value is read back as null, so convert empty hashtags to null to match the stored key.
    updates = add_calendar_columns(keyed).withColumn(
        "hashtag", nullif("hashtag", lit(""))
    )
    table.upsert(
        updates, combine=max_by(table.values(), struct("run_date", *FLAT_POST.names))
    )
