"""Predefined queries that run a batch job on the tables in a data folder and return its output.

Every call uses new scratch folders and, if it publishes, a new database. Calls are therefore isolated from
each other and from any real landing or delivery folder.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tagflow.defaults import LANGUAGE, RESULT_CAP, WATCH_LIST
from tagflow.functions.arguments import LowerBound
from tagflow.functions.dates import utc_midnight
from tagflow.operators.flatten import add_calendar_columns
from tagflow.plans import collect, summaries
from tagflow.plans.backfill import monthly_backfill
from tagflow.plans.deliver import delivery_job
from tagflow.plans.monthly import MonthlyRuns
from tagflow.schemas import KEYED_LANDING, LANDING_BY_RUN
from tagflow.sources import catalog, tables
from tagflow.sources.scratch import materialize, new_scratch_path
from tagflow.sources.tables import raw_posts, table_path
from tagflow.sources.zones import (
    scan_delivery,
    scan_landing,
    write_delivery,
    write_landing,
)

FIRST_RUN = date(2023, 7, 1)
LAST_RUN = date(2024, 6, 1)

POPULAR_POSTS_SQL = """
SELECT user_id, screen_name, follower_count, post_month, post_day, post_text
FROM IDENTIFIER(:table)
WHERE hashtag = :hashtag AND post_year = :year AND follower_count >= :followers
"""

BUSIEST_DAYS_SQL = """
WITH days AS (
  SELECT hashtag, post_year, post_month, post_day, count(*) AS row_count
  FROM IDENTIFIER(:table)
  WHERE post_day IS NOT NULL
  GROUP BY ALL
)
SELECT hashtag, post_year, post_month, sum(row_count) AS row_count,
  max_by(post_day, struct(row_count, -post_day)) AS busiest_day, max(row_count) AS busiest_day_rows
FROM days
GROUP BY ALL
"""


def collect_hashtag(
    spark: SparkSession,
    data_dir: str,
    keyword: str = "covid19",
    since: LowerBound = FIRST_RUN,
) -> DataFrame:
    """Collect one hashtag and return the landing rows."""
    return collect_watch_list(spark, data_dir, [keyword], since)


def collect_watch_list(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = WATCH_LIST,
    since: LowerBound = date(2024, 1, 1),
    lang: str = LANGUAGE,
    cap: int = RESULT_CAP,
) -> DataFrame:
    """Collect a whole watch list and return the landing rows."""
    landing = new_scratch_path(spark, "landing")
    collect.collect_job(raw_posts(spark, data_dir), landing, keywords, since, lang, cap)
    return scan_landing(spark, landing)


def collect_from_pages(
    spark: SparkSession, data_dir: str, cap: int = RESULT_CAP
) -> DataFrame:
    """Collect the saved result pages and return the landing rows."""
    landing = new_scratch_path(spark, "landing")
    collect.collect_pages(spark, table_path(data_dir, "search_pages"), landing, cap)
    return scan_landing(spark, landing)


def collect_from_json_lines(
    spark: SparkSession, data_dir: str, cap: int = RESULT_CAP
) -> DataFrame:
    """Collect the watch list from JSON lines and return row and author counts per hashtag and day."""
    landing = new_scratch_path(spark, "landing")
    rejects = new_scratch_path(spark, "quarantine")
    collect.collect_lines(
        tables.post_lines(spark, data_dir), landing, rejects, since=FIRST_RUN, cap=cap
    )
    return summaries.count_rows_and_authors_per_day(scan_landing(spark, landing))


def collect_requests(
    spark: SparkSession, data_dir: str, cap: int = RESULT_CAP
) -> DataFrame:
    """Process all valid search requests and return landing stats for each."""
    posts = raw_posts(spark, data_dir)
    requests = tables.search_requests(spark, data_dir)
    return collect.serve_requests(
        posts, requests, new_scratch_path(spark, "landing"), cap=cap
    )


def collect_since_last_id(
    spark: SparkSession,
    data_dir: str,
    first_run_on: date = date(2024, 1, 1),
    cap: int = RESULT_CAP,
) -> DataFrame:
    """Return stats for two incremental runs: one on the archive as of `first_run_on`, then one on all of it."""
    posts = raw_posts(spark, data_dir)
    landing = new_scratch_path(spark, "landing")
    snapshot = posts.filter(col("fetched_at") < utc_midnight(first_run_on))
    first_stats, second_stats = (
        collect.collect_new_posts(archive, landing, cap=cap).select(
            lit(run_no).alias("run_no"), "*"
        )
        for run_no, archive in enumerate([snapshot, posts], start=1)
    )
    return first_stats.unionByName(second_stats)


def backfill_overlapping(
    spark: SparkSession, data_dir: str, cap: int = RESULT_CAP
) -> DataFrame:
    """Backfill a year of runs, each with only a lower bound, and return the landing rows."""
    landing = new_scratch_path(spark, "landing")
    monthly_backfill(raw_posts(spark, data_dir), landing, FIRST_RUN, LAST_RUN, cap=cap)
    return scan_landing(spark, landing, LANDING_BY_RUN)


def backfill_by_month(
    spark: SparkSession, data_dir: str, cap: int = RESULT_CAP
) -> DataFrame:
    """Backfill a year of runs, each limited to its own month, and return the landing rows."""
    landing = new_scratch_path(spark, "landing")
    monthly_backfill(
        raw_posts(spark, data_dir), landing, FIRST_RUN, LAST_RUN, cap=cap, bounded=True
    )
    return scan_landing(spark, landing, LANDING_BY_RUN)


def deliver_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver all landing data once and return the delivery rows."""
    return scan_delivery(spark, _deliver(spark, data_dir))


def deliver_rerun_append(
    spark: SparkSession,
    data_dir: str,
    splits: Sequence[date] = (date(2023, 11, 1), date(2024, 3, 1)),
) -> DataFrame:
    """Load landing in batches, append all of it to delivery after each batch, and return monthly row counts."""
    landing = new_scratch_path(spark, "landing")
    delivery = new_scratch_path(spark, "delivery")
    for start, end in pairwise([None, *splits, None]):
        write_landing(
            tables.read_landing_between(spark, data_dir, start, end),
            landing,
            files=None,
        )
        delivery_job(spark, landing, delivery)
    return summaries.count_rows_per_month(scan_delivery(spark, delivery))


def monthly_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = FIRST_RUN,
    cap: int = RESULT_CAP,
) -> DataFrame:
    """Execute one full run and return the published table."""
    runs = _create_monthly_runs(spark, data_dir, cap)
    runs.run(run_date)
    return spark.table(runs.table)


def monthly_run_resume(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2024, 3, 1),
    cap: int = RESULT_CAP,
) -> DataFrame:
    """Stop and restart a run after each stage, then return published row and author counts per day."""
    runs = _create_monthly_runs(spark, data_dir, cap)
    for last_stage in ("collect", "deliver", "publish", "publish"):
        runs.run(run_date, through=last_stage)
    return summaries.count_rows_and_authors_per_day(spark.table(runs.table))


def catch_up_missed_runs(
    spark: SparkSession,
    data_dir: str,
    paused_after: date = date(2023, 12, 1),
    cap: int = RESULT_CAP,
) -> DataFrame:
    """Catch up to `paused_after`, then to `LAST_RUN`, and return published row counts per month."""
    runs = _create_monthly_runs(spark, data_dir, cap)
    runs.catch_up(FIRST_RUN, paused_after)
    runs.catch_up(FIRST_RUN, LAST_RUN)
    return summaries.count_rows_per_month(spark.table(runs.table))


def publish_delivery_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the table twice and return a summary per hashtag."""
    table, delivery = _deliver_and_publish(spark, data_dir)
    catalog.publish(spark, table, delivery)
    return summaries.summarise_hashtags(spark.table(table))


def sync_new_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per catalog partition before and after later runs are delivered and synced."""
    table, delivery = _deliver_and_publish(spark, data_dir)
    before = materialize(summaries.count_rows_by_hashtag(spark.table(table))).toDF(
        "known", "rows_before"
    )
    delivery_job(spark, table_path(data_dir, "landing_keyed"), delivery)
    catalog.sync_partitions(spark, table)
    after = summaries.count_rows_by_hashtag(spark.table(table)).toDF(
        "present", "rows_after"
    )
    hashtag = col("hashtag")
    return (
        catalog.list_hashtag_partitions(spark, table)
        .join(before, hashtag.eqNullSafe(col("known")), "left")
        .join(after, hashtag.eqNullSafe(col("present")), "left")
        .select(
            "hashtag",
            "rows_before",
            "rows_after",
            col("rows_before").isNull().alias("is_new"),
        )
        .fillna(0)
    )


def inherit_table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add files with `post_id` to a table published without that column, and return id coverage per hashtag."""
    table, delivery = _deliver_and_publish(spark, data_dir)
    keyed = scan_landing(spark, table_path(data_dir, "landing_keyed"), KEYED_LANDING)
    write_delivery(add_calendar_columns(keyed), delivery)
    catalog.publish(spark, table, delivery)
    return summaries.compute_post_id_coverage(spark.table(table).to(KEYED_LANDING))


def export_sql_result(
    spark: SparkSession,
    data_dir: str,
    hashtag: str = "GRIPE",
    year: int = 2024,
    followers: int = 1000,
) -> DataFrame:
    """Export and return the result of a parameterized query for one year's posts by popular authors."""
    table, _ = _deliver_and_publish(spark, data_dir)
    args = {"table": table, "hashtag": hashtag, "year": year, "followers": followers}
    output_path = catalog.export_sql(
        spark, POPULAR_POSTS_SQL, args, new_scratch_path(spark, "results")
    )
    return spark.read.parquet(output_path)


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str = BUSIEST_DAYS_SQL,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL on the published table, `IDENTIFIER(:table)`. The default query finds each month's busiest day."""
    table, _ = _deliver_and_publish(spark, data_dir)
    return catalog.run_catalog_sql(spark, sql, {"table": table, **(args or {})})


def portuguese_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a view of the published table with Portuguese column names."""
    table, _ = _deliver_and_publish(spark, data_dir)
    catalog.publish_portuguese_view(spark, f"{table}_pt", table)
    return spark.table(f"{table}_pt")


def _deliver(spark: SparkSession, data_dir: str) -> str:
    delivery = new_scratch_path(spark, "delivery")
    delivery_job(spark, table_path(data_dir, "landing_posts"), delivery)
    return delivery


def _deliver_and_publish(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    table = catalog.create_scratch_table_name(spark)
    delivery = _deliver(spark, data_dir)
    catalog.publish(spark, table, delivery)
    return table, delivery


def _create_monthly_runs(spark: SparkSession, data_dir: str, cap: int) -> MonthlyRuns:
    root = new_scratch_path(spark, "runs")
    folders = {name: f"{root}/{name}" for name in ("landing", "delivery", "state")}
    return MonthlyRuns(
        raw_posts(spark, data_dir),
        table=catalog.create_scratch_table_name(spark),
        cap=cap,
        **folders,
    )
