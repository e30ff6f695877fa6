"""Join large DataFrames with potentially skewed keys to lookup tables with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    map_keys,
    map_values,
    octet_length,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tagflow.sources.scratch import materialize_with_metrics, get_table_size_bytes

# Maximum in-memory size of a broadcast table.
BROADCAST_BYTES = 64 * 2**20
# A key is hot if its row count exceeds both 1 / `MAX_HOT_KEYS` of all rows and `COLD_ROWS`.
MAX_HOT_KEYS = 10_000
COLD_ROWS = 100

_FIELD_BYTES = 8
_ROW_BYTES = 40


def broadcast_if_small(table: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized table, or a selection from one, if its in-memory `size` allows.

    Data can be far smaller on disk than in memory, so if `size` is omitted, a table that is small on disk is
    scanned to estimate it. Large tables get no hint: Spark then uses a shuffle join and splits skewed partitions.
    """
    if size is None and (size := get_table_size_bytes(table)) <= BROADCAST_BYTES:
        size = table.agg(estimate_memory_bytes(table)).first()[0]
    return broadcast(table) if size <= BROADCAST_BYTES else table


def estimate_memory_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression that estimates a table's in-memory size in bytes."""
    field_sizes = (
        _estimate_value_bytes(col(field.name), field.dataType) for field in table.schema
    )
    return coalesce(F.sum(sum(field_sizes, lit(_ROW_BYTES))), lit(0))


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and add a broadcast hint if the size estimated during the write allows."""
    table, (size,) = materialize_with_metrics(rows, estimate_memory_bytes(rows))
    return broadcast_if_small(table, size)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if `lookup` is small, otherwise a shuffle join that splits skewed partitions.

    Both need `lookup` to be materialized: Spark skips skew join optimization when an aggregate feeds a join directly.
    """
    return rows.join(materialize_lookup(lookup), on, how)


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    count_col: str,
    total_rows: int | None = None,
) -> DataFrame:
    """Left-join a `lookup` with one row per key, where `count_col` holds the key's row count in `rows`.

    By definition there are fewer than `MAX_HOT_KEYS` hot keys, so they are broadcast. If the remaining keys are
    too many to broadcast, they use a shuffle join in which rows with hot or null keys are salted.
    If `lookup` is already materialized, pass the sum of `count_col` as `total_rows`.
    """
    if total_rows is None:
        lookup, (total_rows,) = materialize_with_metrics(lookup, F.sum(count_col))
    is_hot = col(count_col) > max(COLD_ROWS, (total_rows or 0) // MAX_HOT_KEYS)
    payload = struct(*(name for name in lookup.columns if name != key))
    hot_lookup = lookup.filter(is_hot).select(key, payload.alias("_hot"))
    # This salt is always 0. A literal would be constant-folded, leaving the shuffle partitioned by key alone.
    cold_lookup = lookup.filter(~is_hot).select(
        key, is_hot.cast("int").alias("_salt"), payload.alias("_cold")
    )
    is_cold = col("_hot").isNull() & col(key).isNotNull()
    return (
        rows.join(broadcast(hot_lookup), key, "left")
        .withColumn("_salt", when(is_cold, 0).otherwise(spark_partition_id() + 1))
        .join(cold_lookup, [key, "_salt"], "left")
        .withColumn("_found", coalesce("_hot", "_cold"))
        .select(*rows.columns, "_found.*")
    )


def with_group_total(
    table: DataFrame, by: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Add a group aggregate to each row, like a window function but without shuffling the group to one task."""
    return join_lookup(table, table.groupBy(*by).agg(agg_expr), list(by))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    zero = lit(0).cast("long")
    match kind:
        case StringType() | BinaryType():
            data_bytes = octet_length(value)
        case StructType():
            data_bytes = sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
                zero,
            )
        case ArrayType():
            data_bytes = aggregate(
                value,
                zero,
                lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
            )
        case MapType():
            key_bytes = _estimate_value_bytes(map_keys(value), ArrayType(kind.keyType))
            data_bytes = key_bytes + _estimate_value_bytes(
                map_values(value), ArrayType(kind.valueType)
            )
        case _:
            return lit(_FIELD_BYTES)
    return coalesce(data_bytes, zero) + 2 * _FIELD_BYTES
