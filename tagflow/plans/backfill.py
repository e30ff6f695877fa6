"""Backfill many monthly runs at once, with no more scans than a single run needs."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from tagflow.defaults import LANGUAGE, RESULT_CAP, WATCH_LIST
from tagflow.functions.dates import (
    list_month_starts,
    next_month,
    utc_midnight,
    utc_month,
)
from tagflow.operators.cap import cap_results
from tagflow.operators.flatten import to_landing_rows
from tagflow.operators.search import (
    explode_by_keyword,
    filter_language,
    filter_since_date,
    search_posts,
)
from tagflow.schemas import LANDING_BY_RUN
from tagflow.sources.folder import ParquetFolder


def monthly_backfill(
    posts: DataFrame,
    landing: str,
    first_run: date,
    last_run: date,
    keywords: Iterable[str] = WATCH_LIST,
    lang: str = LANGUAGE,
    cap: int = RESULT_CAP,
    bounded: bool = False,
) -> None:
    """Write a run to landing for every month start from `first_run` to `last_run`, one partition per run.

    Runs have only a lower bound and therefore overlap, unless `bounded` limits each to its own month.
    Rerunning a month overwrites only that month's partition.
    """
    run_dates = list_month_starts(first_run, last_run)
    if not run_dates:
        raise ValueError(f"no month starts between {first_run} and {last_run}")
    if bounded:
        landing_df = backfill_monthly_runs(
            posts, run_dates[0], run_dates[-1], keywords, lang, cap
        )
    else:
        landing_df = overlapping_runs(posts, run_dates, keywords, lang, cap)
    # Keep `run_date` in the data files so landing readers do not depend on the partition layout.
    by_run = landing_df.withColumn("run", col("run_date")).hint("rebalance", "run")
    ParquetFolder(posts.sparkSession, landing, partition_by="run").replace_partitions(
        by_run, run_dates
    )


def overlapping_runs(
    posts: DataFrame,
    run_dates: Sequence[date],
    keywords: Iterable[str],
    lang: str,
    cap: int,
) -> DataFrame:
    """Return landing rows for runs that each collect the latest posts on or after their run date.

    A later run's results are the earliest run's results filtered by its own date, so one search covers all runs.
    """
    matches = (
        search_posts(posts, keywords, min(run_dates), lang, cap)
        .withColumn("run_date", explode(lit(list(run_dates))))
        .filter(col("created_at") >= utc_midnight(col("run_date")))
    )
    return to_landing_rows(matches, LANDING_BY_RUN)


def backfill_monthly_runs(
    posts: DataFrame,
    first_run: date,
    last_run: date,
    keywords: Iterable[str],
    lang: str,
    cap: int,
) -> DataFrame:
    """Return landing rows for runs that each collect the latest posts within their own month."""
    candidates = filter_since_date(
        filter_language(posts, lang), first_run, until=next_month(last_run)
    )
    matches = explode_by_keyword(
        candidates.withColumn("run_date", utc_month("created_at")), keywords
    )
    return to_landing_rows(
        cap_results(matches, cap, by=["run_date", "keyword"]), LANDING_BY_RUN
    )
