"""Pack documents into fixed-capacity sequences using first-fit decreasing bin packing within random groups."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    sort_array,
    struct,
)
from xxhash import xxh64_intdigest

from tagflow.llm.bpe import (
    TOKEN_TYPE,
    Vocabulary,
    select_encoding_inputs,
    iter_tokenized_documents,
)
from tagflow.llm.corpus import require_positive, text_or_empty
from tagflow.llm.layout import BatchSchema

# Approximate bytes of text per packing group. Larger groups reduce padding but use more memory.
GROUP_BYTES = 4 * 2**20

_PIECE_FIELDS = {
    "doc_id": pa.int64(),
    "start": pa.int64(),
    "length": pa.int64(),
    "tokens": pa.binary(),
    "doc_tokens": pa.int64(),
}
_GROUPED_PIECE_SCHEMA = BatchSchema(**_PIECE_FIELDS, group=pa.int64())
_PACKED_PIECE_SCHEMA = BatchSchema(
    **_PIECE_FIELDS, sequence_id=pa.int64(), offset=pa.int64()
)
_SEQUENCE_SCHEMA = BatchSchema(
    sequence_id=pa.int64(), tokens=pa.binary(), doc_ids=pa.list_(pa.int64())
)


class TournamentTree:
    """Tracks the remaining capacity of each bin. Every inner node holds the maximum of its two children."""

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin with enough capacity. Return the bin index and the item's offset."""
        remaining, node = self._room, 1
        if size > remaining[node]:
            raise ValueError(f"no bin has room for {size}")
        while node < self._first_leaf:
            node = 2 * node if remaining[2 * node] >= size else 2 * node + 1
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary | None = None,
    capacity: int = 2048,
    end_id: int = 1,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece with its assigned sequence.

    Each document is encoded as its token ids followed by `end_id`, for a total of `doc_tokens` tokens. It is
    split only at multiples of `capacity`. Each piece has `start` (its token offset in the document), `length`,
    `tokens` (see `bpe.TOKEN_TYPE`), `sequence_id` (unique but not consecutive) and its `offset` in that sequence
    (pieces are contiguous from 0).

    A seeded hash assigns documents to groups of about `group_bytes` of text, regardless of source or input
    order. After this single shuffle, each group is packed longest piece first, with each piece placed in the
    first sequence it fits. Ties are broken by `doc_id`, `start` and content.

    A null or empty text produces one piece containing only `end_id`. Every row is packed, including rows with
    null ids and duplicate rows; duplicates are spread across groups. Other columns are ignored. Empty input
    produces empty output.
    """
    groups = _group_pieces_randomly(
        docs, vocabulary or Vocabulary(), capacity, end_id, group_bytes, seed
    )
    return groups.applyInArrow(
        lambda pieces: _first_fit_decreasing(pieces, capacity),
        _PACKED_PIECE_SCHEMA.spark,
    )


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary | None = None,
    capacity: int = 2048,
    end_id: int = 1,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return the same rows as `assemble_sequences(pack_documents(...))`, shuffling tokens once instead of twice.

    A sequence never spans groups, so the task that packs a group also concatenates its pieces.
    """
    groups = _group_pieces_randomly(
        docs, vocabulary or Vocabulary(), capacity, end_id, group_bytes, seed
    )
    return groups.applyInArrow(
        lambda pieces: _concat_pieces(_first_fit_decreasing(pieces, capacity)),
        _SEQUENCE_SCHEMA.spark,
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Aggregate stored pieces into one row per `sequence_id`, with unpadded `tokens` and ordered `doc_ids`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "tokens")))
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.tokens", lit(b""), lambda acc, piece: concat(acc, piece)
            ).alias("tokens"),
            col("pieces.doc_id").alias("doc_ids"),
        )
    )


def _group_pieces_randomly(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    group_bytes: int,
    seed: int,
) -> GroupedData:
    """Split tokenized documents into pieces and group them by hash, keeping each document in a single `group`."""
    require_positive(capacity=capacity, group_bytes=group_bytes)
    total_bytes = docs.agg(F.sum(octet_length(text_or_empty()) + 1)).first()[0] or 1
    num_groups = math.ceil(total_bytes / group_bytes)

    def split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_width = TOKEN_TYPE.itemsize
        hash_counts = Counter()
        for tokenized_docs in iter_tokenized_documents(batches, vocabulary, end_id):
            pieces = []
            for doc_id, tokens in tokenized_docs:
                group = (
                    _seeded_document_hash(doc_id, tokens, seed, hash_counts)
                    % num_groups
                )
                num_tokens = len(tokens) // token_width
                for start in range(0, num_tokens, capacity):
                    piece = tokens[
                        start * token_width : (start + capacity) * token_width
                    ]
                    pieces.append(
                        (
                            doc_id,
                            start,
                            len(piece) // token_width,
                            piece,
                            num_tokens,
                            group,
                        )
                    )
            yield _GROUPED_PIECE_SCHEMA.batch(pieces)

    return (
        select_encoding_inputs(docs)
        .mapInArrow(split_documents, _GROUPED_PIECE_SCHEMA.spark)
        .groupBy("group")
    )


def _first_fit_decreasing(pieces: pa.Table, capacity: int) -> pa.Table:
    """Bin-pack the pieces of one group, assigning each a `sequence_id` and `offset`."""
    tie_breakers = [(name, "ascending") for name in ("doc_id", "start", "tokens")]
    sorted_pieces = pieces.drop_columns("group").sort_by(
        [("length", "descending"), *tie_breakers]
    )
    bins = TournamentTree(len(sorted_pieces), capacity)
    bin_indices, offsets = np.array(
        [bins.place(size) for size in sorted_pieces["length"].to_pylist()]
    ).T
    sequence_ids = pieces["group"][0].as_py() << 32 | bin_indices
    return sorted_pieces.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [offsets]
    )


def _concat_pieces(packed_pieces: pa.Table) -> pa.Table:
    sorted_pieces = packed_pieces.sort_by(
        [("sequence_id", "ascending"), ("offset", "ascending")]
    )
    sequence_starts = np.flatnonzero(sorted_pieces["offset"].to_numpy() == 0)
    list_offsets = np.append(sequence_starts, len(sorted_pieces))
    tokens = pa.ListArray.from_arrays(
        list_offsets, sorted_pieces["tokens"].combine_chunks()
    )
    doc_ids = pa.ListArray.from_arrays(
        list_offsets, sorted_pieces["doc_id"].combine_chunks()
    )
    sequence_ids = sorted_pieces["sequence_id"].take(sequence_starts)
    return pa.table(
        {
            "sequence_id": sequence_ids,
            "tokens": pc.binary_join(tokens, b""),
            "doc_ids": doc_ids,
        }
    )


def _seeded_document_hash(
    doc_id: int | None, tokens: bytes, seed: int, hash_counts: Counter
) -> int:
    """Hash a document, salting duplicates. A retried task produces the same hashes regardless of row order."""
    doc_hash = xxh64_intdigest(tokens, xxh64_intdigest(f"{seed} {doc_id}".encode()))
    hash_counts[doc_hash] += 1
    if hash_counts[doc_hash] == 1:
        return doc_hash
    return xxh64_intdigest(
        f"{TaskContext.get().partitionId()} {hash_counts[doc_hash]}".encode(), doc_hash
    )
