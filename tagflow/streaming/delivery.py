"""Incremental load from the landing zone to the delivery zone."""

from pyspark.sql import SparkSession

from tagflow.operators.flatten import add_calendar_columns
from tagflow.sources.zones import get_delivery_folder
from tagflow.streaming.runner import for_each_batch, run_streams, watch_landing


def incremental_delivery(
    spark: SparkSession,
    landing: str,
    delivery: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Load each landing file into the delivery zone exactly once, even across restarts.

    Spark's built-in file sink would hide files that other jobs write to the folder. Committing each batch by
    name leaves a plain delivery folder instead, which can still be compacted and repaired. A file with an unknown
    schema fails its whole batch, which can be retried once that file is fixed or removed.
    """
    delivery_df = add_calendar_columns(watch_landing(spark, landing))
    run_streams(
        for_each_batch(
            delivery_df, get_delivery_folder(spark, delivery).append_once, checkpoint
        ),
        every=every,
    )
