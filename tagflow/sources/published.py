"""Keep the catalog tables backed by a folder consistent while a partition's files are replaced.

File systems cannot replace multiple files atomically. Before any file moves, the partition is therefore copied to
a snapshot under `_stand_ins` and the tables are redirected to it. Their locations are restored after the swap.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tagflow.sources.paths import StoragePath, escape_glob

_COPY_THREADS = 8


class PublishedTables:
    """The catalog tables backed by a folder. Marker files in the folder track them, so jobs need no configuration."""

    def __init__(self, spark: SparkSession, folder: StoragePath) -> None:
        self._spark = spark
        self._folder = folder
        self._own_stand_ins: dict[str, StoragePath] = {}

    def record(self, table: str) -> None:
        marker = self._folder / f"_published/table={quote(table, safe='')}"
        if not marker.exists():
            marker.write_text("")

    def shield(self, directories: Sequence[str]) -> None:
        """Redirect the tables to snapshots of the given partitions until `release` is called."""
        if not (tables := self._tables()):
            return
        directories = [
            directory
            for directory in directories
            if not (self._folder / directory).is_empty()
        ]
        snapshots = {
            directory: folder
            for folder in self._stand_in_folders()
            for directory in folder.names()
        }
        if missing := [
            directory for directory in directories if directory not in snapshots
        ]:
            snapshots |= dict.fromkeys(missing, self._copy(missing))
        for directory in directories:
            self._point(tables, directory, snapshots[directory])

    def release(self) -> None:
        """Restore the tables' partition locations. Snapshots left by an interrupted job are retired, not deleted."""
        for snapshot_dir in self._stand_in_folders():
            tables = self._tables()
            for directory in snapshot_dir.names():
                self._point(tables, directory, self._folder)
            if owned_snapshot := self._own_stand_ins.pop(str(snapshot_dir), None):
                owned_snapshot.remove_own_folder()
            else:
                snapshot_dir.move_to(self._folder / f"_retired/{uuid4().hex}")

    def _tables(self) -> list[str]:
        """Return the recorded tables that still exist in the session catalog and point to this folder."""
        return [
            table
            for table in (self._folder / "_published").partitions("table")
            if self._spark.catalog.tableExists(quoted(table))
            and get_table_location(self._spark, table).qualified()
            == self._folder.qualified()
        ]

    def _stand_in_folders(self) -> list[StoragePath]:
        return [
            self._folder / f"_stand_ins/{name}"
            for name in (self._folder / "_stand_ins").names()
        ]

    def _copy(self, directories: list[str]) -> StoragePath:
        snapshot_dir = self._folder / f"_stand_ins/{uuid4().hex}"
        snapshot_dir.make_own_folder()
        self._own_stand_ins[str(snapshot_dir)] = snapshot_dir

        def copy_partition(directory: str) -> None:
            staging_dir = snapshot_dir / f"_{uuid4().hex}"
            source = f"{self._folder}/{escape_glob(directory)}"
            self._spark.read.option("mergeSchema", True).parquet(source).write.parquet(
                str(staging_dir)
            )
            staging_dir.move_to(snapshot_dir / directory)

        with ThreadPoolExecutor(_COPY_THREADS) as pool:
            list(pool.map(copy_partition, directories))
        return snapshot_dir

    def _point(self, tables: list[str], directory: str, base_path: StoragePath) -> None:
        column, _, value = directory.partition("=")
        sql_args = {
            "value": unquote(value),
            "location": (base_path / directory).qualified(),
        }
        for table in map(quoted, tables):
            try:
                self._spark.sql(
                    f"ALTER TABLE {table} PARTITION ({column} = :value) SET LOCATION :location",
                    sql_args,
                )
            except AnalysisException as error:
                # A partition not yet synced to the catalog is invisible to the table, so it can be skipped.
                if error.getCondition() != "PARTITIONS_NOT_FOUND":
                    raise


def get_table_location(spark: SparkSession, table: str) -> StoragePath:
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(table)}").collect()
    return StoragePath(
        spark, {row.col_name: row.data_type for row in details}["Location"]
    )


def quoted(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))
