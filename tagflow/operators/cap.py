"""Exact selection of the latest N matches per search, even when a search matches most of the archive.

Matches are first counted per search and hour, and only the hours containing the latest matches are ranked.
"""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    timestamp_seconds,
)

from tagflow.defaults import RESULT_CAP
from tagflow.functions.arguments import validate_cap
from tagflow.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR, time_bucket
from tagflow.operators.joins import broadcast_if_small, estimate_memory_bytes
from tagflow.operators.ranking import top_per_group
from tagflow.sources.scratch import materialize_with_metrics

# Tiebreakers for matches with the same timestamp: higher values rank as newer.
ARCHIVE_TIEBREAKERS = ("id", "fetched_at")

# The first lookback covers a multiple of the cap in rows; each later one scales coverage by the growth factor.
_INITIAL_LOOKBACK_FACTOR = 25
_LOOKBACK_GROWTH_FACTOR = 8

# Hour bucket for posts with a null timestamp. It sorts before every real hour.
_NULL_HOUR_SENTINEL = -(2**62)


def cap_results(
    matches: DataFrame,
    n: int = RESULT_CAP,
    by: Sequence[str] = ("keyword",),
    ties: Sequence[str] = ARCHIVE_TIEBREAKERS,
) -> DataFrame:
    """Return the latest `n` matches per search, ranking null timestamps last. The `by` columns identify a search."""
    validate_cap(n)
    return _get_latest_matches(matches, [lit(True)], None, n, by, ties)


def cap_results_with_lookback(
    matches: DataFrame,
    candidates: DataFrame,
    search_count: int,
    n: int,
    by: Sequence[str] = ("keyword",),
    ties: Sequence[str] = ARCHIVE_TIEBREAKERS,
) -> DataFrame:
    """Return the same rows as `cap_results` for a known number of searches, scanning only as far back as needed.

    Finding `matches` among the `candidates` is the expensive step, so matches are counted in the latest days
    first, then in progressively longer earlier periods, until every search has `n` or the archive is exhausted.
    """
    validate_cap(n)
    rows_per_day = dict(
        candidates.groupBy(time_bucket("created_at", SECONDS_PER_DAY)).count().collect()
    )
    return _get_latest_matches(
        matches,
        _iter_lookback_filters(rows_per_day, _INITIAL_LOOKBACK_FACTOR * n),
        search_count,
        n,
        by,
        ties,
    )


def _iter_lookback_filters(
    rows_per_day: dict[int | None, int], min_rows: int
) -> Iterator[Column]:
    """Yield filters that split all rows into growing periods, newest first. The last includes null timestamps."""
    covered_rows, is_unscanned = 0, lit(True)
    for day in sorted(rows_per_day.keys() - {None}, reverse=True):
        covered_rows += rows_per_day[day]
        if covered_rows >= min_rows:
            yield is_unscanned & _created_at_or_after(day * SECONDS_PER_DAY)
            min_rows = covered_rows * _LOOKBACK_GROWTH_FACTOR
            is_unscanned = ~_created_at_or_after(day * SECONDS_PER_DAY)
    yield is_unscanned | col("created_at").isNull()


def _get_latest_matches(
    matches: DataFrame,
    period_filters: Iterable[Column],
    search_count: int | None,
    n: int,
    by: Sequence[str],
    ties: Sequence[str],
) -> DataFrame:
    cutoffs = None
    for in_period in period_filters:
        hourly_counts = (
            matches.filter(in_period)
            .groupBy(*by, _created_hour_bucket().alias("first_hour"))
            .agg(count("*").alias("rows"))
        )
        new_cutoffs = _compute_cutoffs(
            hourly_counts if cutoffs is None else hourly_counts.unionByName(cutoffs),
            n,
            by,
        )
        metrics = (
            count_if(col("rows") >= n),
            F.min("first_hour"),
            F.max("rows"),
            estimate_memory_bytes(new_cutoffs),
        )
        cutoffs, (searches_at_cap, earliest_hour, max_rows, size_bytes) = (
            materialize_with_metrics(new_cutoffs, *metrics)
        )
        if searches_at_cap == search_count:
            break
    if earliest_hour not in (None, _NULL_HOUR_SENTINEL):
        matches = matches.filter(_created_at_or_after(earliest_hour * SECONDS_PER_HOUR))
    recent = matches.join(broadcast_if_small(cutoffs, size_bytes), list(by)).filter(
        _created_hour_bucket() >= col("first_hour")
    )
    newest_first = [desc_nulls_last(name) for name in ("created_at", *ties)]
    return top_per_group(
        recent.select(*matches.columns), by, newest_first, n, max_rows or 0
    ).drop("rank_no")


def _compute_cutoffs(
    interval_counts: DataFrame, n: int, by: Sequence[str]
) -> DataFrame:
    """Merge each search's latest intervals (start `first_hour`, count `rows`) until they cover `n` rows.

    The result is itself an interval and can be fed back in, so a search at its cap ignores older periods.
    """
    newer_row_count = F.sum("rows").over(
        Window.partitionBy(*by).orderBy(desc("first_hour"))
    ) - col("rows")
    return (
        interval_counts.withColumn("newer", newer_row_count)
        .filter(col("newer") < n)
        .groupBy(*by)
        .agg(F.min("first_hour").alias("first_hour"), F.sum("rows").alias("rows"))
    )


def _created_at_or_after(epoch_seconds: int) -> Column:
    """Compare `created_at` with a literal, so predicate pushdown can skip older files."""
    return col("created_at") >= timestamp_seconds(lit(epoch_seconds))


def _created_hour_bucket() -> Column:
    return coalesce(
        time_bucket("created_at", SECONDS_PER_HOUR), lit(_NULL_HOUR_SENTINEL)
    )
