"""Read WARC files of any size in parallel, verifying every record boundary.

A task that starts mid-file cannot distinguish a real record from record-like bytes inside a payload, such as a
nested WARC file. Tasks therefore only emit candidates, each with the offset of the next record. The real records
are those reachable from the start of the file by following these links. Pointer jumping finds them in O(log n)
joins for a chain of length n, and only those records are read.
"""

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, explode, lit, sequence

from tagflow.llm.corpus import require_positive
from tagflow.llm.files import open_seekable
from tagflow.llm.layout import BatchSchema
from tagflow.llm.warc_format import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    extract_payload,
    read_records,
    sha1_digest,
    find_next_record_offset,
)
from tagflow.sources.scratch import materialize, materialize_with_metrics

# Input split size: the number of bytes of a file that a task scans and reads at a time.
SPLIT_BYTES = 4 * 2**20

_BYTES_PER_TASK = 64 * 2**20
_CANDIDATE_SCHEMA = BatchSchema(
    file=pa.string(), offset=pa.int64(), successor=pa.int64(), run_end=pa.int64()
)
_RECORD_SCHEMA = BatchSchema(
    file=pa.string(),
    offset=pa.int64(),
    fields=pa.map_(pa.string(), pa.string()),
    payload=pa.binary(),
    payload_sha1=pa.string(),
)


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    allow_damage: bool = False,
) -> DataFrame:
    """Read all WARC records from a file, directory or glob. `.gz` files should have one gzip member per record.

    Each row contains `file`, `offset`, the header `fields` keyed by lowercase name, the stored `payload` (without
    HTTP headers) and its base32 `payload_sha1`. An empty file or directory produces no rows.

    Raises ValueError if a file is corrupt, meaning its record chain breaks before the end of the file. With
    `allow_damage`, the records before the break are returned instead, since later ones cannot be verified.
    """
    require_positive(split_bytes=split_bytes)
    file_listing = (
        spark.read.format("binaryFile")
        .load(path)
        .select(col("path").alias("file"), "length")
    )
    files, (total_bytes,) = materialize_with_metrics(
        file_listing.filter("length > 0"), F.sum("length")
    )
    tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil((total_bytes or 0) / _BYTES_PER_TASK),
    )
    runs = find_reachable_runs(materialize(find_candidates(files, split_bytes, tasks)))
    if not allow_damage:
        run_ends = runs.select("file", col("run_end").alias("length"))
        if corrupt_file := files.join(run_ends, ["file", "length"], "anti").first():
            raise ValueError(
                f"the chain of records breaks before the end of {corrupt_file.file}"
            )
    return runs.repartition(tasks).mapInArrow(_read_runs, _RECORD_SCHEMA.spark)


def find_candidates(files: DataFrame, split_bytes: int, tasks: int) -> DataFrame:
    """Return each `offset` where a complete record appears to start, with the next record's offset (`successor`).

    Contiguous candidates within a split form a run. `run_end` is the successor of the run's last candidate, so
    links that do not depend on another task are already resolved locally.
    """

    def scan_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            links = _find_links_in_split(
                split["file"], split["length"], split["start"], split_bytes
            )
            rows, next_candidate, run_end = [], None, None
            for offset, record_end in reversed(links):
                run_end = run_end if record_end == next_candidate else record_end
                next_candidate = offset
                rows.append((split["file"], offset, record_end, run_end))
            yield _CANDIDATE_SCHEMA.batch(rows)

    split_starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    return (
        files.withColumn("start", split_starts)
        .repartition(tasks)
        .mapInArrow(scan_splits, _CANDIDATE_SCHEMA.spark)
    )


def find_reachable_runs(candidates: DataFrame) -> DataFrame:
    """Return the byte ranges (`offset` to `run_end`) that contain the real records of each `file`.

    A chain can only enter a run at the start of the file or at the end of another run. After n iterations of
    pointer jumping, each entry point links to the one 2**n runs ahead, and all entry points fewer than 2**n runs
    from the start are marked `reached`.
    """
    key_cols = ["file", "offset"]
    entry_points = candidates.select(
        "file", explode(array(lit(0), "run_end")).alias("offset")
    ).distinct()
    nodes = candidates.join(entry_points, key_cols, "semi").select(
        *key_cols,
        "run_end",
        col("run_end").alias("jump"),
        (col("offset") == 0).alias("reached"),
    )
    can_advance = col("reached") & col("jump").isNotNull()
    while True:
        nodes, (active_count,) = materialize_with_metrics(nodes, count_if(can_advance))
        if not active_count:
            return nodes.filter("reached").select(*key_cols, "run_end")
        reached_targets = (
            nodes.filter(can_advance)
            .select("file", "jump", "reached")
            .toDF(*key_cols, "arrived")
        )
        next_jumps = nodes.select(*key_cols, "jump").toDF("file", "jump", "double_jump")
        nodes = (
            nodes.join(reached_targets, key_cols, "left")
            .join(next_jumps, ["file", "jump"], "left")
            .select(*key_cols, "run_end", "double_jump", coalesce("arrived", "reached"))
            .toDF(*nodes.columns)
        )


def _find_links_in_split(
    file_path: str, file_size: int, split_start: int, split_bytes: int
) -> list[tuple[int, int]]:
    compressed = file_path.endswith(".gz")
    magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
    with open_seekable(file_path) as file:
        file.seek(split_start)
        data = file.read(split_bytes + len(magic) - 1)
        offsets = (
            split_start + match.start() for match in re.finditer(re.escape(magic), data)
        )
        return [
            (offset, record_end)
            for offset in offsets
            if (
                record_end := find_next_record_offset(
                    file, offset, file_size, compressed
                )
            )
        ]


def _read_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in (run for batch in batches for run in batch.to_pylist()):
        file_path = run["file"]
        rows = []
        buffered_bytes = 0
        with open_seekable(file_path) as file:
            for offset, fields, block in read_records(
                file, run["offset"], run["run_end"], file_path.endswith(".gz")
            ):
                payload = extract_payload(fields, block)
                rows.append(
                    (
                        file_path,
                        offset,
                        list(fields.items()),
                        payload,
                        sha1_digest(payload),
                    )
                )
                if (buffered_bytes := buffered_bytes + len(block)) > SPLIT_BYTES:
                    yield _RECORD_SCHEMA.batch(rows)
                    rows, buffered_bytes = [], 0
        yield _RECORD_SCHEMA.batch(rows)
