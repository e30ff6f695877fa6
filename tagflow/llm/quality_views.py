"""Feature extraction for two disjoint views of a document: text content and page metadata."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh32_intdigest

from tagflow.llm.batches import get_bytes_and_offsets, split_words, iter_text_ranges
from tagflow.llm.corpus import valid_utf8_text

_BYTE_BINS = 129
_WORD_BINS = 128
_LENGTH_BINS = 16
_LANGUAGE_BINS = 32
_SOURCE_BINS = 64
_BLOCK_BYTES = 2**20

# Column ranges of each view in the feature matrix.
CONTENT_FEATURES = slice(0, _BYTE_BINS + _WORD_BINS + _LENGTH_BINS + 5)
METADATA_FEATURES = slice(
    CONTENT_FEATURES.stop, CONTENT_FEATURES.stop + _LANGUAGE_BINS + _SOURCE_BINS + 8
)
FEATURE_TYPE = np.dtype("<f2")


def feature_inputs() -> Column:
    """Build the input struct for `extract_features`. A null language or source is treated as a regular value."""
    return struct(
        valid_utf8_text().alias("text"),
        pmod(xxhash64("lang"), lit(_LANGUAGE_BINS)).alias("language"),
        pmod(xxhash64("source"), lit(_SOURCE_BINS)).alias("source"),
        coalesce(
            when(col("n_chars") >= 0, col("n_chars")), length(valid_utf8_text())
        ).alias("n_chars"),
    )


def extract_features(inputs: pa.StructArray) -> np.ndarray:
    """Return a feature matrix with one row per document. Most values are between 0 and 1."""
    chunks = [
        inputs[start:end]
        for start, end in iter_text_ranges(inputs.field("text"), _BLOCK_BYTES)
    ]
    return np.vstack(
        [
            np.column_stack(
                [*_extract_content_features(chunk), *_extract_metadata_features(chunk)]
            ).astype(FEATURE_TYPE)
            for chunk in chunks
        ]
    )


def _extract_content_features(inputs: pa.StructArray) -> list[np.ndarray]:
    """Compute relative frequencies of bytes, hashed words, word lengths and word categories over the full text."""
    texts = inputs.field("text")
    doc_count = len(inputs)
    data, offsets = get_bytes_and_offsets(texts)
    words = split_words(texts)
    codes = words.codes
    doc_indices = words.owners()
    word_counts = np.diff(words.offsets)
    hashes = np.fromiter(
        map(xxh32_intdigest, np.asarray(words.distinct.cast(pa.binary()))), np.int64
    )
    lengths = np.minimum(pc.utf8_length(words.distinct).to_numpy(), _LENGTH_BINS - 1)
    doc_word_keys = doc_indices << 32 | codes
    category_masks = [
        np.asarray(pc.utf8_is_upper(words.distinct))[codes],
        np.asarray(pc.utf8_is_title(words.distinct))[codes],
        np.asarray(pc.utf8_is_alpha(words.distinct))[codes],
        np.diff(doc_word_keys, prepend=-1) == 0,
        np.diff(np.sort(doc_word_keys), prepend=-1) == 0,
    ]
    return [
        _sqrt_normalized_histograms(
            np.repeat(np.arange(doc_count), np.diff(offsets)),
            np.minimum(data, _BYTE_BINS - 1),
            doc_count,
            _BYTE_BINS,
        ),
        _sqrt_normalized_histograms(
            doc_indices, (hashes % _WORD_BINS)[codes], doc_count, _WORD_BINS
        ),
        _sqrt_normalized_histograms(
            doc_indices, lengths[codes], doc_count, _LENGTH_BINS
        ),
        *(
            np.bincount(doc_indices[mask], minlength=doc_count) / word_counts
            for mask in category_masks
        ),
    ]


def _extract_metadata_features(inputs: pa.StructArray) -> list[np.ndarray]:
    """Compute features for language, source, declared size, line layout and compressed size."""
    texts = inputs.field("text")
    codec = pa.Codec("zstd", 1)
    lines = pc.split_pattern(texts, "\n")
    line_bytes = pc.binary_length(lines.values).to_numpy()
    first_line_indices = lines.offsets.to_numpy()[:-1]
    size = pc.binary_length(texts).to_numpy() + 1
    line_count = lines.value_lengths().to_numpy()
    compressed_size = np.array(
        [len(codec.compress(text.as_buffer())) for text in texts]
    )
    min_max_line_bytes = [
        ufunc.reduceat(line_bytes, first_line_indices)
        for ufunc in (np.minimum, np.maximum)
    ]
    size_metrics = [
        inputs.field("n_chars").to_numpy(),
        size,
        compressed_size,
        line_count,
        size / line_count,
        *min_max_line_bytes,
    ]
    return [
        np.eye(_LANGUAGE_BINS)[inputs.field("language").to_numpy()] / 4,
        np.eye(_SOURCE_BINS)[inputs.field("source").to_numpy()] / 4,
        *(np.log1p(metric) / 4 for metric in size_metrics),
        np.minimum(compressed_size / size, 1),
    ]


def _sqrt_normalized_histograms(
    doc_indices: np.ndarray, bins: np.ndarray, doc_count: int, bin_count: int
) -> np.ndarray:
    """Return a normalized histogram per document, taking the square root to stabilize variance across bins."""
    counts = np.bincount(
        doc_indices * bin_count + bins, minlength=doc_count * bin_count
    ).reshape(doc_count, bin_count)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
