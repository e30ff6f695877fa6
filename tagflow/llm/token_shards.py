"""Store token sequences as binary shards in training order, so a trainer can read sequentially from any step.

The output directory contains the shards (`shard-000000.bin`, ...), a Parquet table `index`, and `manifest.json`,
which is written last. Shards have no header and hold consecutive sequences of `length` little-endian token ids.
A slot's byte offset can therefore be computed directly, and resuming takes a single seek.
"""

import json
from collections.abc import Iterable, Iterator
from io import SEEK_END
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from tagflow.llm.bpe import (
    TOKEN_TYPE,
    Vocabulary,
    select_encoding_inputs,
    iter_tokenized_documents,
)
from tagflow.llm.corpus import require_positive
from tagflow.llm.feistel import permute
from tagflow.llm.files import create_output_dir, open_seekable, publishing
from tagflow.llm.layout import BatchSchema
from tagflow.operators.running import add_row_index
from tagflow.sources.paths import StoragePath
from tagflow.sources.scratch import scratch_scope

SEQUENCES_PER_SHARD = 2**14
# Every map task shuffles to every writer. With a million shards, one writer each would fetch sequences one by one.
MAX_WRITERS = 2**13

_IDS_PER_READ = 2**20
_DOC_IDS_TYPE = pa.list_(pa.int64())
_SEQUENCE_SCHEMA = BatchSchema(tokens=pa.binary(), doc_ids=_DOC_IDS_TYPE)
_STAGED_SCHEMA = BatchSchema(
    compressed=pa.binary(), n_tokens=pa.int64(), doc_ids=_DOC_IDS_TYPE
)
_INDEX_SCHEMA = BatchSchema(
    slot=pa.int64(), sequence_no=pa.int64(), n_tokens=pa.int64(), doc_ids=_DOC_IDS_TYPE
)
_STORED_SCHEMA = BatchSchema(
    slot=pa.int64(), shard=pa.int64(), byte_offset=pa.int64(), tokens=pa.binary()
)


class Manifest(NamedTuple):
    sequences: int
    length: int
    id_bytes: int
    pad_id: int
    sequences_per_shard: int
    key: str

    @property
    def id_type(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")

    @property
    def stride(self) -> int:
        return self.length * self.id_bytes

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    def shard_bytes(self, shard: int) -> int:
        return (
            min(
                self.sequences_per_shard,
                self.sequences - shard * self.sequences_per_shard,
            )
            * self.stride
        )

    def locate(self, slot: int) -> tuple[int, int]:
        """Return the slot's shard and its byte offset within that shard."""
        shard, index_in_shard = divmod(slot, self.sequences_per_shard)
        return shard, index_in_shard * self.stride


def split_into_sequences(
    docs: DataFrame, vocabulary: Vocabulary, eos_id: int, length: int = 2048
) -> DataFrame:
    """Tokenize the documents, append `eos_id` to each, and split the stream into sequences of `length` token ids.

    Each output row holds a sequence's `tokens` and `doc_ids`. Each partition is a separate stream, so there is no
    shuffle and only its last sequence can be shorter. A null or empty text contributes only `eos_id`. Rows with
    null or duplicate ids are included. Other columns are ignored. Empty input produces empty output.
    """
    require_positive(length=length)
    stride = length * TOKEN_TYPE.itemsize

    def split_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, doc_ids = b"", []
        for tokenized_docs in iter_tokenized_documents(batches, vocabulary, eos_id):
            full_sequences = []
            for doc_id, tokens in tokenized_docs:
                remaining = memoryview(tokens)
                while remaining:
                    buffer, remaining = (
                        buffer + remaining[: stride - len(buffer)],
                        remaining[stride - len(buffer) :],
                    )
                    doc_ids.append(doc_id)
                    if len(buffer) == stride:
                        full_sequences.append((buffer, doc_ids))
                        buffer, doc_ids = b"", []
            yield _SEQUENCE_SCHEMA.batch(full_sequences)
        if buffer:
            yield _SEQUENCE_SCHEMA.batch([(buffer, doc_ids)])

    return select_encoding_inputs(docs).mapInArrow(
        split_partition, _SEQUENCE_SCHEMA.spark
    )


def write_token_shards(
    sequences: DataFrame,
    path: str,
    key: str,
    pad_id: int,
    length: int = 2048,
    id_bytes: int = 2,
    sequences_per_shard: int = SEQUENCES_PER_SHARD,
    max_writers: int = MAX_WRITERS,
) -> Manifest:
    """Write rows from `split_into_sequences` or `packing.assemble_sequences` to a new directory, shuffled by `key`.

    Sequences are numbered in input order, and a Feistel permutation maps each number to a slot. Each range of
    `sequences_per_shard` slots forms a shard, and up to `max_writers` partitions each write consecutive shards.
    Because slots are a permutation, these partitions are balanced regardless of the data. The same input,
    partitioning and key produce identical files for any number of writers. The index records the
    `sequence_no`, unpadded `n_tokens` and `doc_ids` of each `slot`.

    Short, empty or null sequences are padded with `pad_id`. The job fails if a sequence is too long or has a
    token id that does not fit in `id_bytes`. Duplicate rows each get a slot. Other columns are ignored. Empty
    input produces a manifest with no shards.
    """
    require_positive(
        length=length, sequences_per_shard=sequences_per_shard, max_writers=max_writers
    )
    output_dir = create_output_dir(sequences.sparkSession, path)
    manifest = Manifest(0, length, id_bytes, pad_id, sequences_per_shard, key)
    with scratch_scope(sequences.sparkSession):
        indexed_df, sequence_count = add_row_index(
            _stage_sequences(sequences, manifest), "sequence_no"
        )
        manifest = manifest._replace(sequences=sequence_count)
        assign_slot = arrow_udf(
            lambda indices: pa.array(permute(indices.to_numpy(), sequence_count, key)),
            "long",
        )
        shard_count = max(manifest.shards, 1)
        writer_count = min(shard_count, max_writers)
        sorted_df = (
            indexed_df.withColumn("slot", assign_slot("sequence_no"))
            .repartitionById(
                writer_count,
                expr(
                    f"int((slot div {sequences_per_shard}) * {writer_count} div {shard_count})"
                ),
            )
            .sortWithinPartitions("slot")
        )
        shard_index = sorted_df.mapInArrow(
            lambda batches: _write_shards(batches, output_dir, manifest),
            _INDEX_SCHEMA.spark,
        )
        shard_index.write.parquet(f"{output_dir}/index")
    with publishing(f"{output_dir}/manifest.json") as file:
        file.write(json.dumps(manifest._asdict(), indent=2).encode())
    return manifest


def read_manifest(path: str) -> Manifest:
    with open_seekable(f"{path}/manifest.json") as file:
        return Manifest(**json.load(file))


def stream_sequences(
    path: str, start_slot: int = 0, end_slot: int | None = None
) -> Iterator[np.ndarray]:
    """Yield padded sequences in training order from `start_slot`, as matrices of a few hundred rows.

    If a shard's size does not match the manifest, raise ValueError before yielding any of its rows.
    """
    manifest, slot = read_manifest(path), start_slot
    end_slot = (
        manifest.sequences if end_slot is None else min(end_slot, manifest.sequences)
    )
    while slot < end_slot:
        shard, offset = manifest.locate(slot)
        shard_end = min(end_slot, (shard + 1) * manifest.sequences_per_shard)
        with open_seekable(_shard_path(path, shard)) as file:
            if (size := file.seek(0, SEEK_END)) != manifest.shard_bytes(shard):
                raise ValueError(
                    f"{_shard_path(path, shard)} has {size} bytes, not {manifest.shard_bytes(shard)}"
                )
            file.seek(offset)
            while row_count := min(
                shard_end - slot, _IDS_PER_READ // manifest.length + 1
            ):
                yield np.frombuffer(
                    file.read(row_count * manifest.stride), manifest.id_type
                ).reshape(row_count, manifest.length)
                slot += row_count


def read_token_shards(spark: SparkSession, path: str, start_slot: int = 0) -> DataFrame:
    """Read each `slot` from `start_slot` onward, with its `shard`, `byte_offset` and padded `tokens`."""
    input_dir = StoragePath(spark, path).qualified()
    manifest = read_manifest(input_dir)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            next_slot = max(start_slot, shard * manifest.sequences_per_shard)
            for matrix in stream_sequences(
                input_dir, next_slot, (shard + 1) * manifest.sequences_per_shard
            ):
                rows = enumerate(matrix.astype(TOKEN_TYPE), next_slot)
                yield _STORED_SCHEMA.batch(
                    [
                        (slot, *manifest.locate(slot), ids.tobytes())
                        for slot, ids in rows
                    ]
                )
                next_slot += len(matrix)

    return spark.range(0, manifest.shards, 1, max(manifest.shards, 1)).mapInArrow(
        read_partition, _STORED_SCHEMA.spark
    )


def read_shard_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA.spark).parquet(f"{path}/index")


def _stage_sequences(sequences: DataFrame, manifest: Manifest) -> DataFrame:
    """Cast sequences to the output id width and compress them, since they are both materialized and shuffled."""

    def stage_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 3)
        max_id = np.iinfo(manifest.id_type).max
        for batch in batches:
            rows = []
            for tokens, doc_ids in zip(
                batch["tokens"], batch["doc_ids"].to_pylist(), strict=True
            ):
                ids = np.frombuffer(tokens.as_py() or b"", TOKEN_TYPE)
                if len(ids) > manifest.length or ids.max(initial=0) > max_id:
                    raise ValueError(
                        f"a sequence has over {manifest.length} ids, or an id above {max_id}"
                    )
                rows.append(
                    (
                        codec.compress(ids.astype(manifest.id_type), asbytes=True),
                        len(ids),
                        doc_ids,
                    )
                )
            yield _STAGED_SCHEMA.batch(rows)

    return sequences.select("tokens", "doc_ids").mapInArrow(
        stage_partition, _STAGED_SCHEMA.spark
    )


def _write_shards(
    batches: Iterable[pa.RecordBatch], output_dir: str, manifest: Manifest
) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd")
    padding = np.full(manifest.length, manifest.pad_id, manifest.id_type).tobytes()
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, sequences in groupby(
        rows, lambda row: row["slot"] // manifest.sequences_per_shard
    ):
        index_rows = []
        with publishing(_shard_path(output_dir, shard)) as file:
            for row in sequences:
                size = row["n_tokens"] * manifest.id_bytes
                file.write(
                    codec.decompress(row["compressed"], size, asbytes=True)
                    + padding[size:]
                )
                index_rows.append(
                    (row["slot"], row["sequence_no"], row["n_tokens"], row["doc_ids"])
                )
        yield _INDEX_SCHEMA.batch(index_rows)


def _shard_path(directory: str, shard: int) -> str:
    return f"{directory}/shard-{shard:06d}.bin"
