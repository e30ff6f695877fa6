"""Merge-on-read upserts for tables where every batch updates keys scattered across the key space."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructType

from tagflow.schemas import build_schema
from tagflow.sources.folder import ParquetFolder
from tagflow.sources.paths import StoragePath

_MAX_SMALL_FILES = 256
_FULL_FILE_BYTES = 8 * 2**20


class LayeredTable:
    """A table with one row per key in a `base` layer, and a `recent` layer to which each batch appends its rows.

    `combine` is an aggregate, applied on read, that reduces each key's rows to one struct of the non-key columns.
    The layers are compacted into a new base once `recent` outgrows `base`, so amortized write amplification
    stays low regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        combine: Column,
    ) -> None:
        self._schema = build_schema(schema, layer=StringType())
        self._key = list(key)
        self._combine = combine
        self._root = StoragePath(spark, path)
        self._folder = ParquetFolder(spark, path, partition_by="layer")

    def read(self) -> DataFrame:
        """Merge the layers and return one row per key."""
        return self._resolved(self._folder.read(self._schema))

    def upsert(self, df: DataFrame, name: str) -> None:
        """Merge `df` into the table, using `name` as an idempotency key."""
        layer = "base" if self._folder.is_empty() else "recent"
        self._folder.append_once(self._as_layer(df, layer), name)
        base_dir = self._root / "layer=base"
        recent_dir = self._root / "layer=recent"
        if not (base_dir.exists() and recent_dir.exists()):
            return
        if recent_dir.size() > base_dir.size():
            self.fold()
        elif (
            len(recent_dir.names())
            > _MAX_SMALL_FILES + recent_dir.size() // _FULL_FILE_BYTES
        ):
            recent_df = self._folder.read(self._schema).filter(col("layer") == "recent")
            self._folder.replace_partitions(
                self._as_layer(recent_df, "recent"), ["recent"]
            )

    def fold(self) -> None:
        """Compact the layers to one row per key, so the folder can also be read as plain Parquet."""
        self._folder.recover()
        self._folder.replace_all(
            self._as_layer(self._folder.read(self._schema), "base")
        )

    def _as_layer(self, df: DataFrame, layer: str) -> DataFrame:
        return self._resolved(df).withColumn("layer", lit(layer))

    def _resolved(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*self._key)
            .agg(self._combine.alias("values"))
            .select(*self._key, "values.*")
        )
