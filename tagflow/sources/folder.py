"""A Parquet folder with transactional writes, so a job that fails midway neither loses nor duplicates rows.

Spark's overwrite mode deletes the old files before the new ones are in place, and its append mode cannot
distinguish a retry from a new load. Here each write is first staged in full in `_changes/draft`, hidden from
readers. A single rename to `_changes/pending` commits it. Its files are then moved into place, and the commit
moves to `_changes/done`, the permanent commit log. The next writer completes any interrupted commit.

When files are replaced, SQL queries on a published table see each partition as it was either before or after
the commit, regardless of where the file swap is interrupted; see `published`.

Nothing is deleted: replaced files stay under `_retired` until the folder's owner expires them. The data
remains plain Parquet in standard partition directories. Concurrent writers are not supported.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from hashlib import sha256
from itertools import accumulate, islice
from typing import Any
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, count, lit, map_from_arrays, pmod, sha2, xxhash64
from pyspark.sql.types import StructType

from tagflow.schemas import rename_fields
from tagflow.sources.paths import StoragePath, escape_glob
from tagflow.sources.published import PublishedTables
from tagflow.sources.scratch import materialize

# The column in which `read_for_update` returns each row's source file path.
FILE_COLUMN = "_file"
# Maximum number of files replaced per commit by jobs that may touch an unbounded number of files.
FILES_PER_COMMIT = 10_000

_RENAME_THREADS = 16


class ParquetFolder:
    """Parquet files under one path, partitioned by at most one column.

    `stored_names` maps logical column names to their physical names in files and directories, where they differ.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        stored_names: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.partition_by = partition_by
        self.stored_names = dict(stored_names or {})
        self._root = StoragePath(spark, path)
        self.tables = PublishedTables(spark, self._root)
        self._is_in_series = False

    def stored_name(self, column: str) -> str:
        return self.stored_names.get(column, column)

    def read(self, schema: StructType) -> DataFrame:
        """Read all committed rows. Unpartitioned folders are read recursively."""
        return self.read_with_files(schema).drop(FILE_COLUMN)

    def read_with_files(self, schema: StructType) -> DataFrame:
        """Read all committed rows, with each row's source file in `FILE_COLUMN`."""
        pending = self._changes("pending")
        if not pending:
            return self._scan(self._root, schema)
        dfs = [
            self._scan(self._change("pending", name) / "new", schema)
            for name in pending
        ]
        entries_to_retire = {
            entry for name in pending for entry in self._still_to_retire(name)
        }
        if retained_entries := list(self._entries_except(entries_to_retire)):
            dfs.append(self._scan(self._root, schema, retained_entries))
        return reduce(DataFrame.unionByName, dfs)

    def read_for_update(self, schema: StructType) -> DataFrame:
        """Complete pending commits, then read all rows with `FILE_COLUMN`. Creates the folder if it is missing."""
        self.recover()
        self._root.make_folder()
        return self._scan(self._root, schema)

    def read_files(self, files: Iterable[str], schema: StructType) -> DataFrame:
        """Read only `files`, given as `FILE_COLUMN` values. The result includes that column."""
        return self._scan(self._root, schema, self._entries_of(files))

    def entries(self) -> list[str]:
        """List the top-level entries, including those that a pending commit has yet to move into place."""
        staging_dirs = [
            self._change("pending", name) / "new" for name in self._changes("pending")
        ]
        return [
            entry for folder in (self._root, *staging_dirs) for entry in folder.names()
        ]

    def is_empty(self) -> bool:
        return self._root.is_empty() and not self._changes("pending")

    def notes(self) -> list[dict[str, Any]]:
        """Return the notes stored in each commit's manifest."""
        states = ("pending", "done")
        return [
            self._manifest(state, name)["notes"]
            for state in states
            for name in self._changes(state)
        ]

    def recover(self) -> None:
        """Complete all pending commits, including any left by an interrupted job."""
        for name in self._changes("pending"):
            self._swap_in(name)
        if not self._is_in_series:
            self.tables.release()

    @contextmanager
    def series_of_changes(self) -> Iterator[None]:
        """Keep published tables on their snapshots until the block exits, so its commits can share them."""
        self._is_in_series = True
        try:
            yield
        finally:
            self._is_in_series = False
        self.tables.release()

    def append(self, df: DataFrame) -> None:
        """Append rows, keeping the existing files."""
        self.recover()
        self._writer(df).mode("append").parquet(str(self._root))

    def append_once(
        self, df: DataFrame, name: str, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Append rows, using the commit `name` as an idempotency key. `notes` are stored in the same commit."""
        self.recover()
        self._commit(df, [], name, notes)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the folder with `df` in a single commit."""
        self.recover()
        self._commit(df, self._root.names())

    def replace_partitions(self, df: DataFrame, values: Iterable[Any]) -> None:
        """Replace the partitions matching `values` with `df` in a single commit."""
        self.recover()
        partition_values = {
            None if value in (None, "") else str(value) for value in values
        }
        directories = self._root.partitions(self.stored_name(self.partition_by))
        self._commit(
            df,
            [
                entry
                for value, entry in directories.items()
                if value in partition_values
            ],
        )

    def replace_files(
        self, df: DataFrame, files: Iterable[str], name: str | None = None
    ) -> None:
        """Replace `files` (`FILE_COLUMN` values) with `df` in a single commit. Idempotent per `name`."""
        entries_to_retire = []
        for directory, entries in self._by_partition(self._entries_of(files)).items():
            is_full_partition = directory and len(entries) == len(
                (self._root / directory).names()
            )
            entries_to_retire += [directory] if is_full_partition else entries
        self._commit(df, entries_to_retire, name)

    def rewrite_files(self, df: DataFrame, files: Sequence[str]) -> None:
        """Rewrite each file to contain only the rows of `df` whose `FILE_COLUMN` points to it.

        File paths are preserved, so a stream that has already read them does not reprocess them as new files.
        """
        draft_dir = self._change("draft", uuid4().hex)
        entries = self._entries_of(files)
        by_file_df = df.withColumn(FILE_COLUMN, sha2(FILE_COLUMN, 256)).repartition(
            FILE_COLUMN
        )
        by_file_df.write.option("maxRecordsPerFile", 0).partitionBy(
            FILE_COLUMN
        ).parquet(str(draft_dir / "parts"))
        for file, entry in zip(files, entries, strict=True):
            part_dir = (
                draft_dir / f"parts/{FILE_COLUMN}={sha256(file.encode()).hexdigest()}"
            )
            for part_file in part_dir.names():
                (part_dir / part_file).move_to(draft_dir / f"new/{entry}")
        (draft_dir / "new").make_folder()
        self._commit_draft(draft_dir, entries, uuid4().hex)

    def hand_over_leftovers(self, target: str) -> None:
        """Move all rows that readers do not see, in replaced files and abandoned writes, to another folder."""
        self.recover()
        for hidden_dir in ("_retired", "_changes/draft", "_temporary"):
            if (self._root / hidden_dir).exists():
                (self._root / hidden_dir).move_to(
                    StoragePath(self.spark, target) / uuid4().hex
                )

    def _commit(
        self,
        df: DataFrame,
        entries_to_retire: list[str],
        name: str | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        name = name or uuid4().hex
        if self._change("done", name).exists():
            return
        draft_dir = self._change("draft", uuid4().hex)
        self._writer(df).parquet(str(draft_dir / "new"))
        self._commit_draft(draft_dir, entries_to_retire, name, notes)

    def _commit_draft(
        self,
        draft_dir: StoragePath,
        entries_to_retire: list[str],
        name: str,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        (draft_dir / "manifest.json").write_text(
            json.dumps({"retire": entries_to_retire, "notes": notes or {}})
        )
        draft_dir.move_to(self._change("pending", name))
        self.recover()

    def _swap_in(self, name: str) -> None:
        """Apply a commit one partition at a time, so even direct Parquet readers see at most one incomplete."""
        commit_dir = self._change("pending", name)
        staging_dir = commit_dir / "new"
        to_retire = self._by_partition(self._still_to_retire(name))
        to_add = self._by_partition(staging_dir.names())
        affected_partitions = sorted({*to_retire, *to_add})
        if to_retire:
            self.tables.shield(affected_partitions)
        for directory in affected_partitions:
            _move_all(
                (self._root / entry, self._retired(name, entry))
                for entry in to_retire[directory]
            )
            _move_all(_plan_moves(staging_dir, self._root, to_add[directory]))
        commit_dir.move_to(self._change("done", name))

    def _still_to_retire(self, name: str) -> list[str]:
        entries = self._manifest("pending", name)["retire"]
        return [entry for entry in entries if not self._retired(name, entry).exists()]

    def _entries_except(self, excluded: set[str], prefix: str = "") -> Iterator[str]:
        """Yield the entries not in `excluded`, expanding partially excluded directories into their files."""
        affected_names = {
            entry[len(prefix) :].partition("/")[0]
            for entry in excluded
            if entry.startswith(prefix)
        }
        for name in (self._root / prefix).names():
            if name not in affected_names:
                yield prefix + name
            elif prefix + name not in excluded:
                yield from self._entries_except(excluded, f"{prefix}{name}/")

    def _entries_of(self, files: Iterable[str]) -> list[str]:
        """Convert `FILE_COLUMN` values to paths relative to the folder."""
        depth = self._root.depth()
        return [
            unquote(urlsplit(file).path).split("/", depth + 1)[-1] for file in files
        ]

    def _by_partition(self, entries: Iterable[str]) -> dict[str, list[str]]:
        groups = defaultdict(list)
        for entry in entries:
            groups[entry.partition("/")[0] if self.partition_by else ""].append(entry)
        return groups

    def _manifest(self, state: str, name: str) -> dict[str, Any]:
        return json.loads((self._change(state, name) / "manifest.json").read_text())

    def _changes(self, state: str) -> list[str]:
        return (self._root / f"_changes/{state}").names()

    def _change(self, state: str, name: str) -> StoragePath:
        return self._root / f"_changes/{state}/{name}"

    def _retired(self, name: str, entry: str) -> StoragePath:
        return self._root / f"_retired/{name}/{entry}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.drop(FILE_COLUMN).withColumnsRenamed(self.stored_names).write
        return (
            writer.partitionBy(self.stored_name(self.partition_by))
            if self.partition_by
            else writer
        )

    def _scan(
        self,
        base_path: StoragePath,
        schema: StructType,
        entries: list[str] | None = None,
    ) -> DataFrame:
        stored_schema = rename_fields(schema, self.stored_names)
        reader = self.spark.read.schema(stored_schema).option(
            "recursiveFileLookup", self.partition_by is None
        )
        if entries is None:
            df = reader.parquet(str(base_path))
        else:
            paths = [f"{base_path}/{escape_glob(entry)}" for entry in entries]
            df = reader.option("basePath", str(base_path)).parquet(*paths)
        columns = [col(self.stored_name(name)).alias(name) for name in schema.names]
        return df.select(*columns, col("_metadata.file_path").alias(FILE_COLUMN))


def list_source_files(df: DataFrame) -> list[str]:
    """Collect the source files of rows from `read_for_update`. The result is no larger than Spark's file listing."""
    return [row[FILE_COLUMN] for row in df.select(FILE_COLUMN).distinct().collect()]


def iter_file_batches(df: DataFrame) -> Iterator[list[str]]:
    """Yield the same files as `list_source_files`, in batches of at most `FILES_PER_COMMIT`."""
    files = (
        row[FILE_COLUMN]
        for row in materialize(df.select(FILE_COLUMN).distinct()).toLocalIterator()
    )
    while batch := list(islice(files, FILES_PER_COMMIT)):
        yield batch


def repartition_evenly(df: DataFrame, num_files: int | None) -> DataFrame:
    """Repartition evenly into `num_files` write tasks, regardless of data skew. None skips the shuffle."""
    return df if num_files is None else df.repartition(num_files)


def repartition_evenly_by_key(
    scan_df: DataFrame, key: Column, files_per_key: Mapping[Any, int]
) -> DataFrame:
    """Distribute each key's rows evenly across the number of dedicated write tasks given in `files_per_key`."""
    *offsets, num_partitions = accumulate(files_per_key.values(), initial=0)
    key_offset = map_from_arrays(lit(list(files_per_key)), lit(offsets))[key]
    key_partition_count = map_from_arrays(
        lit(list(files_per_key)), lit(list(files_per_key.values()))
    )[key]
    # Salting by source file and row index spreads even duplicate rows evenly and is stable across task retries.
    salt = pmod(
        xxhash64("_metadata.file_path", "_metadata.row_index"), key_partition_count
    )
    salted_df = scan_df.withColumn("task", (key_offset + salt).cast("int"))
    return salted_df.repartitionById(num_partitions, "task").drop("task")


def is_first_row_of_file() -> Column:
    """Return a predicate that matches the first row of each non-empty file in a scan."""
    return col("_metadata.row_index") == 0


def count_rows_per_file(scan_df: DataFrame) -> DataFrame:
    """Count the rows in each non-empty file of a scan."""
    return scan_df.groupBy(col("_metadata.file_path")).agg(
        count("*").alias("row_count")
    )


def _plan_moves(
    staged: StoragePath, live: StoragePath, entries: list[str]
) -> Iterator[tuple[StoragePath, StoragePath]]:
    """Yield (source, target) moves for staged entries, merging recursively into existing directories."""
    for entry in entries:
        if (live / entry).exists():
            yield from _plan_moves(
                staged / entry, live / entry, (staged / entry).names()
            )
        else:
            yield staged / entry, live / entry


def _move_all(moves: Iterable[tuple[StoragePath, StoragePath]]) -> None:
    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        for future in [pool.submit(source.move_to, target) for source, target in moves]:
            future.result()
