"""File-backed micro-batch history, for streaming state that grows without bound and must never expire."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tagflow.operators.joins import join_lookup
from tagflow.operators.ranges import compute_covering_ranges, in_ranges
from tagflow.sources.paths import StoragePath


class _Batch(NamedTuple):
    path: str
    low: int
    high: int


@dataclass(frozen=True)
class BatchHistory:
    """Stores the rows of every processed batch, in one directory per batch.

    `grows_along` names an integer column that tends to increase across batches. Each directory name records that
    column's min and max for data skipping. Previous rows are returned only if they lie within `margin` of one of
    the ranges covering a batch, so a single old value scans only nearby directories, not every later one.
    """

    path: str
    key: Sequence[str]
    grows_along: str
    margin: int = 0

    def add(self, df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """Store a batch and return its rows and the previous rows with matching keys. Idempotent on replay."""
        root = StoragePath(df.sparkSession, self.path)
        stored_batches = _list_stored_batches(root)
        batch = stored_batches.pop(name, None) or self._store(root, df, name)
        reader = df.sparkSession.read.schema(df.schema)
        incoming_df = reader.parquet(batch.path)
        ranges = (
            compute_covering_ranges(incoming_df, self.grows_along, self.margin)
            if stored_batches
            else []
        )
        overlapping_paths = [
            path
            for path, low, high in stored_batches.values()
            if any(low <= end and high >= start for start, end in ranges)
        ]
        if not overlapping_paths:
            return incoming_df, incoming_df.filter(lit(False))
        candidates_df = reader.parquet(*overlapping_paths).filter(
            in_ranges(self.grows_along, ranges)
        )
        return incoming_df, join_lookup(
            candidates_df,
            incoming_df.select(*self.key).distinct(),
            list(self.key),
            "semi",
        )

    def _store(self, root: StoragePath, df: DataFrame, name: str) -> _Batch:
        staging_path = root / f"_draft-{uuid4().hex}"
        df.write.parquet(str(staging_path))
        staged_df = df.sparkSession.read.schema(df.schema).parquet(str(staging_path))
        low, high = (
            staged_df.agg(F.min(self.grows_along), F.max(self.grows_along))
            .fillna(0)
            .first()
        )
        batch_path = root / f"{name}_{low}_{high}"
        staging_path.move_to(batch_path)
        return _Batch(str(batch_path), low, high)


def _list_stored_batches(root: StoragePath) -> dict[str, _Batch]:
    batches = {}
    for directory in root.names():
        name, low, high = directory.rsplit("_", 2)
        batches[name] = _Batch(f"{root}/{directory}", int(low), int(high))
    return batches
