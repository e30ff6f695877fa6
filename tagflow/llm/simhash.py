"""Near-duplicate detection using SimHash and a hierarchical index in Gray code order.

Distinct fingerprints are sorted by Gray rank and split into pages. Above the pages, the index has one node table
per level, traversed top-down with joins to find candidate page pairs. Within a page, each task builds a local
`GrayIndex`. The search is exact: nothing is capped or sampled.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_and,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tagflow.llm.corpus import doc_id, require_positive, row_as_struct, text_or_empty
from tagflow.llm.gray_index import (
    PREFIX_SHIFTS,
    GrayIndex,
    split_into_pages,
    label_connected_components,
)
from tagflow.llm.layout import BatchSchema
from tagflow.operators.graph import connected_components
from tagflow.operators.joins import (
    broadcast_if_small,
    join_lookup,
    join_skewed,
    estimate_memory_bytes,
)
from tagflow.operators.running import add_row_index
from tagflow.sources.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Maximum fingerprints per page. A task holds two pages and their indexes in memory at a time, about 40 MB.
PAGE_SIZE = 2**17

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15
# Pages are built from fixed-length ranges of the sort order, so they do not depend on the partitioning.
_PAGES_PER_RANGE = 16
_FAN_OUT_BITS = 4
_PAGE_SCHEMA = BatchSchema(ones=pa.int64(), zeros=pa.int64(), fingerprints=pa.binary())


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (see `simhash`) as a signed long, and `component_id`.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the smallest id in the
    connected component. Exact duplicates share a fingerprint, which is deduplicated before the search.

    Null texts and texts without words have fingerprint zero, which is linked like any other. A `component_id`
    is null only if all ids in the component are null. Every row gets a result, including duplicates. Other
    columns are ignored. Empty input produces empty output.
    """
    assignments = _assign_canonical_documents(
        docs, shingle_words, max_distance, page_size
    )
    return assignments.select(
        "identity.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Keep exactly one row per `mark_near_duplicates` component, preserving all input columns regardless of name.

    The row with the smallest id is kept, with ties broken by text hash. Rows that match on both are
    deduplicated separately, so that step does not shuffle any other texts.
    """
    assignments = _assign_canonical_documents(
        docs, shingle_words, max_distance, page_size
    )
    is_canonical = col("identity") == col("keeper")
    duplicate_keys = (
        assignments.groupBy("identity", is_canonical.alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    duplicate_keys, (repeated_canonical_count, size_bytes) = materialize_with_metrics(
        duplicate_keys, count_if("stays"), estimate_memory_bytes(duplicate_keys)
    )
    keyed_docs = docs.select(row_as_struct(), _row_identity())
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys.select("identity"), size_bytes),
        "identity",
        "anti",
    )
    if repeated_canonical_count:
        canonical_duplicates = join_lookup(
            keyed_docs,
            duplicate_keys.filter("stays").select("identity"),
            "identity",
            "semi",
        )
        deduplicated = deduplicated.unionByName(
            canonical_duplicates.dropDuplicates(["identity"])
        )
    return deduplicated.select("row.*")


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bits set in more than half of the text's shingle hashes (XXH64, seed 42), counting duplicates.

    ASCII letters are lowercased, and words are delimited by ASCII whitespace. A shingle is `shingle_words`
    consecutive words joined by spaces, or all the words if the text is shorter.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(_HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "little", signed=True
    )


def rank_by_gray_code(fingerprints: DataFrame) -> DataFrame:
    """Materialize the rows with a consecutive `place` index in Gray code order. Fingerprints must be distinct."""
    ranked = fingerprints.withColumn("rank", _gray_rank(col("fingerprint")))
    return add_row_index(
        ranked.repartitionByRange("rank").sortWithinPartitions("rank").drop("rank"),
        "place",
    )[0]


def link_similar_fingerprints(
    ranked: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges (`src`, `dst`) connecting similar fingerprints in the output of `rank_by_gray_code`.

    The edges yield the same connected components as all pairs within `max_distance` would. Tasks emit only a
    spanning forest for each page pair, so dense clusters produce few rows.
    """

    def build_pages(range_table: pa.Table) -> pa.Table:
        rows = []
        for page in split_into_pages(
            range_table.sort_by("place")["fingerprint"].to_numpy().view(np.uint64),
            page_size,
        ):
            ones, zeros = (
                np.bitwise_and.reduce(bits.view(np.int64)) for bits in (page, ~page)
            )
            rows.append((ones, zeros, page.astype("<u8").tobytes()))
        return pa.table(_PAGE_SCHEMA.batch(rows))

    range_id = expr(f"place div {_PAGES_PER_RANGE * page_size}").alias("stretch")
    by_range = (
        ranked.select("place", "fingerprint", range_id)
        .repartitionByRange("stretch")
        .groupBy("stretch")
    )
    pages, page_count = add_row_index(
        by_range.applyInArrow(build_pages, _PAGE_SCHEMA.spark), "node"
    )
    page_contents = pages.select("node", "fingerprints").hint("merge")
    return (
        _find_candidate_page_pairs(pages.drop("fingerprints"), page_count, max_distance)
        .join(page_contents.toDF("left", "left_page"), "left")
        .join(page_contents.toDF("right", "right_page"), "right")
        .select(
            "left_page",
            when(col("left") != col("right"), col("right_page")).alias("right_page"),
        )
        .mapInArrow(
            lambda batches: _link_pages(batches, max_distance), "src long, dst long"
        )
    )


def _assign_canonical_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, page_size: int
) -> DataFrame:
    """Return each row's `identity`, `fingerprint` and `keeper`, the minimum identity in its component."""
    require_positive(shingle_words=shingle_words, page_size=page_size)

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    doc_fingerprints = materialize(
        docs.select(
            _row_identity(),
            compute_fingerprints(text_or_empty().cast("binary")).alias("fingerprint"),
        )
    )
    distinct_fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("identity").alias("first"), count("*").alias("copies")
    )
    distinct_fingerprints = rank_by_gray_code(distinct_fingerprints)
    components = connected_components(
        link_similar_fingerprints(distinct_fingerprints, max_distance, page_size)
    )
    duplicates = materialize(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical_docs = duplicates.groupBy("component").agg(
        F.min("first").alias("keeper"), count("*").alias("members")
    )
    canonical_lookup = join_skewed(
        duplicates, canonical_docs, "component", "members"
    ).select("fingerprint", "copies", "keeper")
    return join_skewed(
        doc_fingerprints, canonical_lookup, "fingerprint", "copies"
    ).select("identity", "fingerprint", coalesce("keeper", "identity").alias("keeper"))


def _row_identity() -> Column:
    """Build a composite key that distinguishes rows with null or duplicate ids. It sorts by id, nulls last."""
    is_id_null = col("doc_id").isNull().alias("lacks_id")
    text_hash = xxhash64(text_or_empty()).alias("text_hash")
    return struct(is_id_null, doc_id(), text_hash).alias("identity")


def _gray_rank(fingerprint: Column) -> Column:
    """Return the reflected Gray code rank, with the sign bit flipped so it sorts correctly as a signed long."""

    def xor_shift(rank: Column, shift: Column) -> Column:
        return rank.bitwiseXOR(call_function("shiftrightunsigned", rank, shift))

    return aggregate(lit(list(PREFIX_SHIFTS)), fingerprint, xor_shift).bitwiseXOR(
        lit(-(2**63))
    )


def _find_candidate_page_pairs(
    pages: DataFrame, page_count: int, max_distance: int
) -> DataFrame:
    """Return page pairs (`left` <= `right`) whose per-page constant bits differ in at most `max_distance` positions.

    Every 16 consecutive nodes share a parent, which holds the bitwise AND of their `ones` and `zeros` masks. The
    tree is traversed top-down, comparing only the children of node pairs that have not been pruned.
    """
    levels = [pages]
    while page_count > 1 << (_FAN_OUT_BITS * len(levels)):
        parents = pages.groupBy(
            shiftright("node", _FAN_OUT_BITS * len(levels)).alias("node")
        )
        levels.append(
            parents.agg(bit_and("ones").alias("ones"), bit_and("zeros").alias("zeros"))
        )
    distance_lower_bound = expr("bit_count((a.ones & b.zeros) | (a.zeros & b.ones))")
    pairs = pages.sparkSession.range(1).select(
        col("id").alias("left"), col("id").alias("right")
    )
    for nodes in reversed(levels):
        children = nodes.select(
            shiftright("node", _FAN_OUT_BITS), struct("node", "ones", "zeros")
        )
        children = materialize(children.toDF("parent", "child"))
        pairs = (
            pairs.join(children.toDF("left", "a"), "left")
            .join(children.toDF("right", "b"), "right")
            .filter(
                (col("a.node") <= col("b.node"))
                & (distance_lower_bound <= max_distance)
            )
            .select(col("a.node").alias("left"), col("b.node").alias("right"))
        )
    return pairs


def _link_pages(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left_page, right_page in zip(*batch.columns, strict=True):
            left, right = (
                np.frombuffer(page.as_py() or b"", "<u8")
                for page in (left_page, right_page)
            )
            if len(right):
                pairs = GrayIndex(left).pairs_with(GrayIndex(right), max_distance)
                edges = (
                    (left_indices, len(left) + right_indices)
                    for left_indices, right_indices in pairs
                )
            else:
                edges = GrayIndex(left).pairs_within(max_distance)
            fingerprints = np.concatenate([left, right]).view(np.int64)
            roots = fingerprints[label_connected_components(len(fingerprints), edges)]
            yield pa.record_batch(
                {
                    "src": fingerprints[roots != fingerprints],
                    "dst": roots[roots != fingerprints],
                }
            )
