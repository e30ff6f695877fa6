"""Utilities for processing a task's text in size-bounded Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Interned(NamedTuple):
    """Dictionary-encoded lists: `codes` index into `distinct`, so each distinct value is processed only once."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def rows(self, start: int, end: int) -> "Interned":
        offsets = self.offsets[start : end + 1]
        return self._replace(
            codes=self.codes[offsets[0] : offsets[-1]], offsets=offsets - offsets[0]
        )

    def owners(self) -> np.ndarray:
        """Return the parent list index of each element."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def expand(self, replacements: pa.ListArray) -> pa.ListArray:
        """Flat-map each list, replacing every element with the entry of `replacements` at its code."""
        replacement_offsets = replacements.offsets.to_numpy()
        starts = replacement_offsets[self.codes]
        sizes = replacement_offsets[1:][self.codes] - starts
        output_offsets = sizes_to_offsets(sizes)
        take_indices = np.repeat(starts - output_offsets[:-1], sizes) + np.arange(
            output_offsets[-1], dtype=np.int32
        )
        return pa.ListArray.from_arrays(
            output_offsets[self.offsets], replacements.values.take(take_indices)
        )


def dictionary_encode_lists(lists: pa.ListArray) -> Interned:
    encoded = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy()
    return Interned(
        encoded.dictionary, encoded.indices.to_numpy(), offsets - offsets[0]
    )


def split_words(texts: pa.Array) -> Interned:
    """Split on ASCII whitespace. Empty text and leading or trailing whitespace produce an empty word."""
    return dictionary_encode_lists(pc.ascii_split_whitespace(texts))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets: the start of each list, followed by the end of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def iter_row_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Iterate over consecutive row ranges whose total size, excluding the last row, is below `limit`."""
    row_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    range_starts = np.flatnonzero(np.diff(row_offsets // limit, prepend=-1))
    return pairwise([*range_starts.tolist(), len(sizes)])


def iter_text_ranges(texts: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    return iter_row_ranges(pc.binary_length(texts).to_numpy() + 1, limit)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about `block_bytes`. A `text` value is never split, regardless of its length.

    Arrow's memory pool retains freed memory even in idle workers, so it is released after every output batch.
    """
    buffered, buffered_bytes = [], 0
    for batch in batches:
        for start, end in iter_text_ranges(batch["text"], block_bytes // 16 + 1):
            buffered.append(batch.slice(start, end - start))
            buffered_bytes += buffered[-1].nbytes
            if buffered_bytes >= block_bytes:
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
                pa.default_memory_pool().release_unused()
    if buffered:
        yield pa.concat_batches(buffered)
    pa.default_memory_pool().release_unused()


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
