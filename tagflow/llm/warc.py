"""Write web pages to WARC files with payload deduplication, and read them back."""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, substring_index, when

from tagflow.llm.corpus import valid_utf8_text, text_or_empty
from tagflow.llm.files import create_output_dir, publishing
from tagflow.llm.layout import BatchSchema
from tagflow.llm.warc_format import encode_record, sha1_digest
from tagflow.llm.warc_reader import SPLIT_BYTES, read_warc
from tagflow.operators.joins import join_skewed
from tagflow.sources.paths import StoragePath
from tagflow.sources.scratch import materialize

# Standard WARC profile for a revisit record that omits its payload because an identical one is already stored.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_ROWS_PER_BATCH = 256
_FILE_SUMMARY_SCHEMA = BatchSchema(
    file=pa.string(), records=pa.int64(), bytes=pa.int64()
)


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new directory and return a summary per file.

    The payload is the UTF-8 encoded HTML. Payloads of at least `min_revisit_bytes` are deduplicated: the page with
    the smallest id is written as a response record, and its duplicates as revisit records that refer to it. Each
    non-empty partition produces one file, and `_SUCCESS` marks the output as complete. All records are timestamped
    with `captured_at`, which defaults to the current time.

    Null HTML becomes an empty payload, and a null or empty URL becomes `about:blank`. URL characters other than
    visible ASCII are percent-encoded. Null ids sort last. Rows that share both the smallest id and the payload are
    all written as responses. Other columns are ignored. Empty input produces a directory with no WARC files.
    """
    spark = pages.sparkSession
    output_dir = create_output_dir(spark, path)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        valid_utf8_text("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", sha2("payload", 256))
    duplicate_groups = (
        hashed_pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _ROWS_PER_BATCH)
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
        records = (
            _record(page, warc_date, compress)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        if first_record := next(records, None):
            file_path = f"{output_dir}/part-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
            with publishing(file_path) as file:
                record_sizes = [
                    file.write(record) for record in chain([first_record], records)
                ]
            yield _FILE_SUMMARY_SCHEMA.batch(
                [(file_path, len(record_sizes), sum(record_sizes))]
            )

    file_summaries = materialize(
        join_skewed(hashed_pages, duplicate_groups, "content", "copies").mapInArrow(
            write_partition, _FILE_SUMMARY_SCHEMA.spark
        )
    )
    (StoragePath(spark, output_dir) / "_SUCCESS").write_text("")
    return file_summaries


def read_pages(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read `write_warc` output as pages with `page_id`, `url`, `record_type`, `refers_to` and `html`.

    For a revisit record, `html` is null and `refers_to` is the id of the page that stores it. `payload_bytes` and
    `payload_digest` (base32 SHA-1) describe the full payload. They are computed for response records and read from
    the headers for revisit records.
    """
    fields = col("fields")
    is_revisit = fields["warc-type"] == "revisit"
    declared_digest = substring_index(fields["warc-payload-digest"], ":", -1)
    return read_warc(spark, path, split_bytes).select(
        fields["page-id"].cast("long").alias("page_id"),
        when(is_revisit, fields["payload-length"].cast("long"))
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(col("payload_sha1"))
        .alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].cast("long").alias("refers_to"),
        fields["warc-target-uri"].alias("url"),
        when(~is_revisit, col("payload").cast("string")).alias("html"),
    )


def _record(page: dict, warc_date: str, compress: bool) -> bytes:
    payload = page["payload"]
    is_revisit = page["first_id"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["content"], warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"], safe=punctuation) or _PLACEHOLDER_URL,
        "WARC-Payload-Digest": f"sha1:{sha1_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(page["first_id"], page["content"], warc_date),
            "Refers-To-Page-ID": page["first_id"],
            "Payload-Length": len(payload),
        }
    return encode_record(
        fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload), compress
    )


def _record_id(page_id: int | None, content_hash: str, warc_date: str) -> str:
    """Return a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{content_hash}/{warc_date}').urn}>"
