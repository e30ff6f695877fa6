"""Upserts into a Parquet folder that holds one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from tagflow.operators.joins import broadcast_if_small
from tagflow.operators.ranges import compute_covering_ranges, in_ranges
from tagflow.sources.folder import FILE_COLUMN, ParquetFolder, list_source_files
from tagflow.sources.scratch import materialize, scratch_scope


class KeyedTable:
    """A copy-on-write table: a merge appends new keys and rewrites only the files that contain changed rows.

    `grows_along` names a non-null integer key column whose values tend to increase across batches, such as
    post IDs. It enables data skipping: a batch is compared only with the files that overlap its key ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partition_by: str | None = None,
        grows_along: str | None = None,
    ) -> None:
        self.schema = schema
        self.key = list(key)
        self._grows_along = grows_along
        self._folder = ParquetFolder(spark, path, partition_by)

    def read(self) -> DataFrame:
        return self._folder.read(self.schema)

    def read_for_update(self) -> DataFrame:
        """Read the stored rows, with each row's source file in `FILE_COLUMN`."""
        return self._folder.read_for_update(self.schema)

    def is_empty(self) -> bool:
        return self._folder.is_empty()

    def values(self) -> Column:
        """Return the non-key columns as a struct."""
        return struct(*(name for name in self.schema.names if name not in self.key))

    def upsert(
        self, df: DataFrame, combine: Column | None = None, name: str | None = None
    ) -> None:
        """Merge `df` into the table.

        `combine` is an aggregate that reduces each key's rows to one struct shaped like `values`. It resolves
        conflicts both within the batch and between the batch and the table. Without it, `df` must have unique
        keys, and its rows overwrite the stored ones. A non-idempotent merge, such as a sum, needs a `name` as
        an idempotency key so that it is applied only once.
        """
        if combine is not None:
            df = (
                df.groupBy(*self.key)
                .agg(combine.alias("after"))
                .select(*self.key, "after.*")
            )
        if self.is_empty():
            self.exchange(df, name=name)
            return
        with scratch_scope(df.sparkSession):
            changes_df = materialize(
                self._changes(materialize(df.select(*self.schema.names)), combine)
            )
            if not changes_df.isEmpty():
                self.exchange(
                    changes_df, changes_df.filter(col(FILE_COLUMN).isNotNull()), name
                )

    def exchange(
        self,
        inserts_df: DataFrame,
        deletes_df: DataFrame | None = None,
        name: str | None = None,
    ) -> None:
        """Apply inserts and deletes in one commit. `deletes_df` is a materialized table of keys with `FILE_COLUMN`."""
        files = [] if deletes_df is None else list_source_files(deletes_df)
        output_df = inserts_df.select(*self.schema.names)
        if files:
            existing_df = self._folder.read_files(files, self.schema).drop(FILE_COLUMN)
            output_df = output_df.unionByName(
                self._match(existing_df, deletes_df, "anti")
            )
        self._folder.replace_files(output_df, files, name)

    def _changes(self, batch_df: DataFrame, combine: Column | None) -> DataFrame:
        """Return the new row for each inserted or updated key, with the `FILE_COLUMN` of its old row, if any."""
        existing_df = self.read_for_update()
        if self._grows_along:
            existing_df = existing_df.filter(
                in_ranges(
                    self._grows_along,
                    compute_covering_ranges(batch_df, self._grows_along),
                )
            )
        if combine is None:
            combine = max_by(self.values(), col(FILE_COLUMN).isNull())
        matched_df = self._match(existing_df, batch_df, "semi").withColumn(
            "before", self.values()
        )
        # A union uses its left side's session. Keep the batch on the right: stateful streams disable AQE in theirs.
        return (
            matched_df.unionByName(batch_df, allowMissingColumns=True)
            .groupBy(*self.key)
            .agg(
                combine.alias("after"),
                F.max("before").alias("before"),
                F.max(FILE_COLUMN).alias(FILE_COLUMN),
            )
            .filter(~col("after").eqNullSafe(col("before")))
            .select(*self.key, "after.*", FILE_COLUMN)
        )

    def _match(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        join_condition = [
            col(f"rows.{name}").eqNullSafe(col(f"keys.{name}")) for name in self.key
        ]
        return df.alias("rows").join(
            broadcast_if_small(keys_df.select(*self.key)).alias("keys"),
            join_condition,
            how,
        )
