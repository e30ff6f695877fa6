"""Two-pass exact deduplication, using a Bloom filter so that most rows skip the shuffle.

The first pass adds each text hash to a counting Bloom filter and keeps the cells with a count of at least two.
The second pass probes those cells for each row. A duplicate text always has all its cells set and goes on to an
exact grouping by SHA-256. Nearly every other row has an unset cell and bypasses the grouping.

This is a blocked Bloom filter: a hash selects one 64-bit word and one cell in each of its four lanes. The filter
is thus a table of words, built by an aggregation and probed by a broadcast join, with no Python on the executors.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    conv,
    count,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    sha2,
    shiftleft,
    shiftright,
    struct,
    substring,
    try_sum,
    when,
)

from tagflow.llm.corpus import (
    ascii_lower,
    doc_id,
    require_positive,
    row_as_struct,
    text_or_empty,
)
from tagflow.operators.joins import join_skewed
from tagflow.sources.scratch import materialize, materialize_with_metrics

# Maximum number of filter words to broadcast. With up to eight duplicated texts per word, the false positive rate
# stays under 4%. More duplicates raise that rate, which shuffles extra rows but never changes the result.
MAX_FILTER_WORDS = 2**23

_ROWS_PER_WORD = 2
_LANES = range(4)
# During counting, each lane is a separate long holding 15 four-bit counters.
_CELLS_PER_LANE = 15
_FULL_COUNTER = 15
_COUNTER_LOW_BITS_MASK = 0x111_1111_1111_1111


class DuplicateFilter(NamedTuple):
    """Bloom filter of possibly duplicated hashes: the `bits` of each `word`, plus the hash-to-word mapping."""

    words: DataFrame
    counted_words: int
    max_words: int

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows by `text_sha256` into definitely unique rows and duplicate candidates."""
        probe_mask = _bitwise_or_all(
            [shiftleft(_counter_increment(lane), lane) for lane in _LANES]
        )
        word = _word_index(self.counted_words) % self.max_words
        probed_df = df.withColumn("word", word).join(
            broadcast(self.words), "word", "left"
        )
        is_candidate = (
            coalesce(col("bits"), lit(0)).bitwiseAND(probe_mask) == probe_mask
        )
        return probed_df.filter(~is_candidate).drop("word", "bits"), probed_df.filter(
            is_candidate
        ).drop("word", "bits")


def mark_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Flag exact duplicates, returning `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    Texts are duplicates if they are identical after lowercasing A-Z, and `text_sha256` is the hash of that
    normalized text. In each group, the row with the largest id is `kept`, and `keep_id` is that id.

    Null and empty texts are treated as equal. Null ids sort lowest. Identical rows all count towards
    `group_size`, and exactly one is kept. Other columns are ignored. Empty input produces empty output.
    """
    hashed_df = docs.select(
        doc_id(), text_sha256(), monotonically_increasing_id().alias("row_no")
    )
    hashes_df, (row_count,) = materialize_with_metrics(hashed_df, count("*"))
    unique_df, candidates_df = build_duplicate_filter(
        hashes_df, row_count, max_filter_words
    ).split(hashes_df)
    row_key = struct("doc_id", "row_no")
    groups_df = candidates_df.groupBy("text_sha256").agg(
        F.max(row_key).alias("keeper"), count("*").alias("group_size")
    )
    return (
        join_skewed(candidates_df, groups_df, "text_sha256", "group_size")
        .unionByName(unique_df.withColumns({"keeper": row_key, "group_size": lit(1)}))
        .select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("keeper.row_no") == col("row_no")).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, preserving all input columns regardless of name.

    Only duplicate candidates are shuffled, and at most one per distinct text per task.
    """
    hashes_df, (row_count,) = materialize_with_metrics(
        docs.select(text_sha256()), count("*")
    )
    hashed_df = docs.select(row_as_struct(), text_sha256())
    unique_df, candidates_df = build_duplicate_filter(
        hashes_df, row_count, max_filter_words
    ).split(hashed_df)
    deduped_df = candidates_df.groupBy("text_sha256").agg(
        max_by("row", struct("row.doc_id")).alias("row")
    )
    return unique_df.unionByName(deduped_df).select("row.*")


def text_sha256() -> Column:
    return sha2(ascii_lower(text_or_empty()), 256).alias("text_sha256")


def build_duplicate_filter(
    hashes_df: DataFrame, row_count: int, max_words: int = MAX_FILTER_WORDS
) -> DuplicateFilter:
    """Build the Bloom filter (the first pass) from a DataFrame of `row_count` `text_sha256` values.

    The counting filter scales with the row count and stays distributed. Only words with a counter above one in
    every lane are kept, and these are merged modulo `max_words` to bound the broadcast size.
    """
    require_positive(max_words=max_words)
    counted_words = row_count // _ROWS_PER_WORD + 1
    counters = [
        try_sum(_counter_increment(lane)).alias(f"lane_{lane}") for lane in _LANES
    ]
    duplicate_masks = [_duplicate_counter_mask(col(f"lane_{lane}")) for lane in _LANES]
    words_df = (
        hashes_df.groupBy(_word_index(counted_words).alias("word"))
        .agg(count("*").alias("rows"), *counters)
        .filter(least(*duplicate_masks) > 0)
        .groupBy((col("word") % max_words).alias("word"))
        .agg(
            bit_or(
                _bitwise_or_all(
                    [shiftleft(duplicate_masks[lane], lane) for lane in _LANES]
                )
            ).alias("bits")
        )
    )
    return DuplicateFilter(materialize(words_df), counted_words, max_words)


def _word_index(counted_words: int) -> Column:
    return _parse_hash_digits(0, 15) % counted_words


def _counter_increment(lane: int) -> Column:
    """Return the value that increments the counter selected by the hash in the given lane."""
    cell = _parse_hash_digits(16 + 4 * lane, 4) % _CELLS_PER_LANE
    return call_function("shiftleft", lit(1).cast("long"), (4 * cell).cast("int"))


def _duplicate_counter_mask(counters: Column) -> Column:
    """Return a mask with the low bit set for each counter above one, or for all if any may have overflowed."""
    above_one = _bitwise_or_all(
        [shiftright(counters, shift) for shift in (1, 2, 3)]
    ).bitwiseAND(_COUNTER_LOW_BITS_MASK)
    return when(col("rows") > _FULL_COUNTER, _COUNTER_LOW_BITS_MASK).otherwise(
        above_one
    )


def _parse_hash_digits(start: int, length: int) -> Column:
    return conv(substring("text_sha256", start + 1, length), 16, 10).cast("long")


def _bitwise_or_all(masks: list[Column]) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), masks)
