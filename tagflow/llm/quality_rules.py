"""Quality rules with adaptive thresholds per language and source, using only built-in DataFrame functions.

Metric distributions vary by language and source, so thresholds are derived from the data. Each group's quartiles
are estimated with KLL sketches over all its documents, and documents outside the interquartile range (IQR) fences
fail. Unlike a percentile cutoff, IQR fences remove nothing from a group that has no outliers.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count_if,
    crc32,
    get,
    kll_merge_agg_float,
    kll_sketch_agg_float,
    kll_sketch_get_quantile_float,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    spark_partition_id,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tagflow.llm.corpus import evaluate_once, doc_id, row_as_struct, text_or_empty
from tagflow.operators.joins import join_skewed
from tagflow.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]+"
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Sketches are exact up to this many values. Beyond that, the rank error is below 0.05%.
_SKETCH_SIZE = 8192
_TASKS_PER_MERGE = 256


class _RatioRule(NamedTuple):
    """A rule on `count / units`. Small samples are noisy, so the fences are widened by `noise / sqrt(units)`."""

    name: str
    count: str
    units: str
    noise: float
    has_floor: bool = False

    def ratio(self) -> Column:
        return try_divide(self.count, self.units).cast("float")

    def is_broken(self) -> Column:
        fences = col("fences")[self.name]
        tolerance = try_divide(lit(self.noise), sqrt(self.units))
        too_high = self.ratio() > fences["high"] + tolerance
        return (
            too_high | (self.ratio() < fences["low"] - tolerance)
            if self.has_floor
            else too_high
        )


_RULES = [
    _RatioRule("word_length", "word_chars", "n_words", noise=8, has_floor=True),
    _RatioRule("symbols", "n_symbols", "n_words", noise=1),
    _RatioRule("duplicate_lines", "n_dup_lines", "n_lines", noise=1),
    _RatioRule("repeated_words", "n_repeat_words", "n_words", noise=WINDOW_WORDS),
]


def apply_quality_rules(
    docs: DataFrame, spread: float = 3.0, min_group_docs: int = 100
) -> DataFrame:
    """Return each row's `doc_id`, counts from `compute_text_counts`, `base_failed`, `kept` and `broken_rules`.

    A row is `kept` if it passes the base rules and its group's adaptive rules on mean word length, symbols per
    word, duplicate line ratio and repeated word ratio. See `compute_adaptive_fences` for the parameters. The
    texts are scanned once and never shuffled.

    Null or empty texts have no words and fail. A null language or source is treated as a regular value. Fences
    are inclusive. Every row is counted and evaluated, including those with null or duplicate ids. Other columns
    are ignored. Empty input produces empty output.
    """
    counts = materialize(compute_text_counts(docs))
    evaluated = _evaluate_rules(
        counts, compute_adaptive_fences(counts, spread, min_group_docs)
    )
    return evaluated.select(
        "doc_id", *_COUNT_COLUMNS, "base_failed", "kept", "broken_rules"
    )


def drop_rule_breakers(
    docs: DataFrame, spread: float = 3.0, min_group_docs: int = 100
) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, preserving all input columns regardless of name.

    The text counts are computed twice, which is cheaper than joining the texts to the rule results.
    """
    fences = compute_adaptive_fences(compute_text_counts(docs), spread, min_group_docs)
    return (
        _evaluate_rules(compute_text_counts(docs, row_as_struct()), fences)
        .filter("kept")
        .select("row.*")
    )


def compute_text_counts(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return each row's `doc_id`, `group` (language and source), counts over its full text, and `base_failed`.

    Words are delimited by ASCII whitespace, and `word_chars` counts their code points. `n_symbols` counts the
    characters `#*$%&|<>`. `n_lines` counts non-blank lines, of which `n_dup_lines` duplicate an earlier line.
    `n_repeat_words` counts words covered by an eight-word window that occurs more than once. The base rules
    require at least 20 words, of which at most 30% are repeated.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": octet_length(text)
        - octet_length(regexp_replace(text, _SYMBOL_PATTERN, "")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > WINDOW_WORDS, evaluate_once(words, _count_repeated_words)
        ).otherwise(0),
    }
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    df = docs.select(
        text_or_empty().alias("text"),
        doc_id(),
        struct("lang", "source").alias("group"),
        *passthrough_cols
    )
    return (
        df.withColumn("words", regexp_extract_all(text, lit(_WORD_PATTERN), 0))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
        )
        .select(
            *df.columns[1:],
            *(count.cast("long").alias(name) for name, count in counts.items())
        )
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
    )


def compute_adaptive_fences(
    counts: DataFrame, spread: float = 3.0, min_group_docs: int = 100
) -> DataFrame:
    """Return the row count (`rows`) and per-rule low and high `fences` for each `group` in `compute_text_counts`.

    The fences are `Q1 - spread * IQR` and `Q3 + spread * IQR`, computed over documents that pass the base rules.
    A group with fewer than `min_group_docs` such documents falls back to the merged sketches of its language,
    or of the whole corpus if the language also has too few. Sketches of over 8,192 values are randomised, so
    results for documents very close to a fence can vary between runs.

    Each task sketches its own rows, and sketches are merged in two stages so a large group is not a hot key.
    """
    passes_base = ~col("base_failed")
    sketch_aggs = [
        kll_sketch_agg_float(when(passes_base, rule.ratio()), _SKETCH_SIZE).alias(
            rule.name
        )
        for rule in _RULES
    ]
    partial_sketches = (
        counts.withColumn("lane", (spark_partition_id() / _TASKS_PER_MERGE).cast("int"))
        .groupBy("group", "lane")
        .agg(
            F.count("*").alias("rows"),
            count_if(passes_base).alias("docs"),
            *sketch_aggs
        )
    )
    groups = materialize(_merge_sketches(partial_sketches, "group")).withColumn(
        "language", struct("group.lang")
    )
    languages = materialize(_merge_sketches(groups, "language")).withColumn(
        "corpus", lit(0)
    )

    def build_fences(name: str, min_docs: int) -> Column:
        rule_fences = struct(
            *(
                _compute_iqr_fences(col(rule.name), spread).alias(rule.name)
                for rule in _RULES
            )
        )
        return when(col("docs") >= max(min_docs, 1), rule_fences).alias(name)

    corpus_fences = _merge_sketches(languages, "corpus").select(
        build_fences("fences", 1)
    )
    group_fences = groups.select(
        "group", "language", "rows", build_fences("own", min_group_docs)
    )
    language_fences = languages.select(
        "language", "parts", build_fences("borrowed", min_group_docs)
    )
    return join_skewed(group_fences, language_fences, "language", "parts").select(
        "group",
        "rows",
        coalesce("own", "borrowed", corpus_fences.scalar()).alias("fences"),
    )


def _evaluate_rules(counts: DataFrame, fences: DataFrame) -> DataFrame:
    adaptive_violations = array_compact(
        array(*(when(rule.is_broken(), rule.name) for rule in _RULES))
    )
    return (
        join_skewed(counts, fences, "group", "rows")
        .withColumn(
            "broken_rules",
            when(col("base_failed"), lit(["base"])).otherwise(adaptive_violations),
        )
        .withColumn("kept", size("broken_rules") == 0)
    )


def _merge_sketches(sketches: DataFrame, key: str) -> DataFrame:
    merge_aggs = [
        kll_merge_agg_float(rule.name, _SKETCH_SIZE).alias(rule.name) for rule in _RULES
    ]
    totals = [F.sum(name).alias(name) for name in ("rows", "docs")]
    return sketches.groupBy(key).agg(F.count("*").alias("parts"), *totals, *merge_aggs)


def _compute_iqr_fences(sketch: Column, spread: float) -> Column:
    q1, q3 = (
        kll_sketch_get_quantile_float(sketch, lit(rank)).cast("double")
        for rank in (0.25, 0.75)
    )
    margin = spread * (q3 - q1)
    return struct((q1 - margin).alias("low"), (q3 + margin).alias("high"))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. Most texts have none, so a cheap hash check avoids building the strings."""
    window_count = size(words) - WINDOW_WORDS + 1

    def build_window(start: Column) -> Column:
        return struct(
            array_join(F.slice(words, start, WINDOW_WORDS), " ").alias("words"),
            start.alias("start"),
        )

    windows = sort_array(transform(sequence(lit(1), window_count), build_window))
    covered_count = evaluate_once(
        evaluate_once(windows, _find_repeated_window_starts), _count_covered_words
    )
    distinct_hash_count = size(
        array_distinct(F.slice(_hash_windows(words), 1, window_count))
    )
    return when(distinct_hash_count < window_count, covered_count).otherwise(0)


def _hash_windows(words: Column, width: int = WINDOW_WORDS) -> Column:
    """Hash each sliding window of `width` words by recursively combining the hashes of its two halves."""
    if width == 1:
        return transform(words, crc32)

    def combine_hashes(half_hashes: Column) -> Column:
        right_hashes = F.slice(half_hashes, width // 2 + 1, size(half_hashes))
        return zip_with(
            half_hashes,
            right_hashes,
            lambda left, right: shiftleft(left, 2 * width).bitwiseXOR(right),
        )

    return evaluate_once(_hash_windows(words, width // 2), combine_hashes)


def _find_repeated_window_starts(windows: Column) -> Column:
    """Return the start positions of duplicate windows in ascending order. `windows` must be sorted."""

    def is_repeated(window: Column, index: Column) -> Column:
        prev_words = get(windows, index - 1)["words"]
        next_words = get(windows, index + 1)["words"]
        return (window["words"] == prev_words) | (window["words"] == next_words)

    return sort_array(
        transform(F.filter(windows, is_repeated), lambda window: window["start"])
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows, truncating each at the next start to avoid double counting."""
    lengths = transform(
        starts,
        lambda start, index: least(lit(WINDOW_WORDS), get(starts, index + 1) - start),
    )
    return aggregate(lengths, lit(0), lambda total, words: total + words)
