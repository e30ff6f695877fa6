"""Running aggregates over ordered groups of any size.

A regular window function sends a whole group to one task. Here the data is range-partitioned into roughly equal
slices, so a large group spans many partitions, and only one partial aggregate per group and slice is carried forward.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tagflow.sources.scratch import materialize_with_metrics


def assign_range_slices(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, int]:
    """Range-partition the rows and return them with a `slice_no` column, along with the number of slices.

    `slice_no` is non-decreasing in each group's sort order. Range boundaries are sampled, so the result is
    materialized to keep them stable.
    """
    partitioned = df.repartitionByRange(*by, *order).withColumn(
        "slice_no", spark_partition_id()
    )
    sliced, (last_slice,) = materialize_with_metrics(partitioned, F.max("slice_no"))
    return sliced, (last_slice or 0) + 1


def add_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value_col: str,
    by: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add `output_col`, the running aggregate of `value_col` per group, including the current row and its ties.

    `agg_func` must give the same result when applied to its own partial aggregates, as sum, min and max do.
    """
    sliced, num_slices = assign_range_slices(df, by, order)
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("slice_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        sliced.groupBy(*by, "slice_no")
        .agg(agg_func(value_col).alias(value_col))
        .withColumns(
            {
                value_col: agg_func(value_col).over(preceding_window),
                "_carried": lit(True),
            }
        )
        .filter(col(value_col).isNotNull())
    )
    slice_window = Window.partitionBy(*by, "slice_no").orderBy(
        desc_nulls_last("_carried"), *order
    )
    return (
        sliced.unionByName(prefix_aggregates, allowMissingColumns=True)
        .repartitionById(num_slices, "slice_no")
        .withColumn(output_col, agg_func(value_col).over(slice_window))
        .filter(col("_carried").isNull())
        .drop("_carried", "slice_no")
    )


def add_row_index(df: DataFrame, index_col: str) -> tuple[DataFrame, int]:
    """Return the rows with a consecutive zero-based index in their current order, along with the row count.

    The rows are not shuffled: each partition is indexed locally, then adjusted by a broadcast per-partition offset.
    """
    id_columns = {
        index_col: monotonically_increasing_id(),
        "_task": spark_partition_id(),
    }
    with_ids, (row_count,) = materialize_with_metrics(
        df.withColumns(id_columns), count("*")
    )
    rows_before = F.sum("rows").over(Window.orderBy("_task")) - col("rows")
    offsets = (
        with_ids.groupBy("_task")
        .agg(count("*").alias("rows"), F.min(index_col).alias("first"))
        .select("_task", (rows_before - col("first")).alias("_shift"))
    )
    indexed = with_ids.join(broadcast(offsets), "_task").withColumn(
        index_col, col(index_col) + col("_shift")
    )
    return indexed.drop("_task", "_shift"), row_count
