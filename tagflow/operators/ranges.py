"""Summarize an integer column as a few value ranges, for use in data-skipping filters."""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

_NUM_BUCKETS = 4096
_MAX_RANGES = 32


def compute_covering_ranges(
    df: DataFrame, column: str, margin: int = 0
) -> list[tuple[int, int]]:
    """Return a few inclusive ranges that cover all values, split at the widest gaps and padded by `margin`."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None:
        return []
    bucket = expr(f"{column} div {(high - low) // _NUM_BUCKETS + 1}")
    bucket_ranges = sorted(
        row[1:]
        for row in df.groupBy(bucket)
        .agg(F.min(column), F.max(column))
        .dropna()
        .collect()
    )
    gaps = sorted(
        ((prev[1], curr[0]) for prev, curr in pairwise(bucket_ranges)),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = [
        low,
        *(bound for gap in sorted(gaps[: _MAX_RANGES - 1]) for bound in gap),
        high,
    ]
    return [
        (start - margin, end + margin)
        for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    ]


def in_ranges(column: str, ranges: list[tuple[int, int]]) -> Column:
    return reduce(
        or_, (col(column).between(low, high) for low, high in ranges), lit(False)
    )
