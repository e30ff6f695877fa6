"""Select the top rows per group without shuffling a large group to a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, row_number, spark_partition_id, struct

# Maximum group size that a single task may sort.
ROWS_PER_TASK = 250_000

_DEFAULT_SALT_BUCKETS = 1024
_SMALL_LIMIT_THRESHOLD = 100


def top_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    largest_group: int | None = None,
) -> DataFrame:
    """Return the top `n` rows per group by `order`, numbered from 1 in `rank_no`.

    For small `n`, Spark's window group limit keeps `n` rows per group in each task before the shuffle. For
    larger `n`, rows are ranked within salt buckets first, and each bucket's top rows are then ranked together.
    If the row count of the `largest_group` is given, only as many salted stages run as that size requires.
    """
    group_limit_threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > min(_SMALL_LIMIT_THRESHOLD, group_limit_threshold):
        salt = spark_partition_id()
        for num_buckets in _plan_salt_buckets(n, largest_group):
            rows = _top_n_per_group(
                rows.withColumn("_lane", salt % num_buckets), [*by, "_lane"], order, n
            )
            salt = col("_lane")
    return _top_n_per_group(rows.drop("_lane", "rank_no"), by, order, n)


def get_max_row_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order` values for each key, dropping the `order` columns.

    Map-side partial aggregation reduces the rows of a hot key before they are shuffled.
    """
    payload = struct(*(name for name in rows.columns if name not in (*key, *order)))
    return (
        rows.groupBy(*key)
        .agg(max_by(payload, struct(*order)).alias("_row"))
        .select(*key, "_row.*")
    )


def get_latest_posts(archive: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate posts by `id`, keeping `columns` from the most recently fetched version.

    Versions can differ in any field, so filter after deduplicating. `columns` are evaluated before the shuffle,
    so pass expressions that extract what is needed from the text to avoid shuffling the text itself.
    """
    return get_max_row_per_key(
        archive.select("id", "fetched_at", *columns), ["id"], ["fetched_at"]
    )


def _plan_salt_buckets(n: int, largest_group: int | None) -> list[int]:
    if largest_group is None:
        return [_DEFAULT_SALT_BUCKETS]
    rows_per_bucket = max(ROWS_PER_TASK, 2 * n)
    bucket_counts = []
    while largest_group > rows_per_bucket:
        bucket_counts.append(math.ceil(largest_group / rows_per_bucket))
        largest_group = bucket_counts[-1] * n
    return bucket_counts


def _top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("rank_no", rank).filter(col("rank_no") <= n)
