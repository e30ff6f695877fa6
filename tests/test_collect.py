"""Tests for the landing zone output of the collect and backfill jobs."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from tagflow.plans import collect
from tagflow.plans.backfill import monthly_backfill
from tagflow.schemas import LANDING, LANDING_BY_RUN
from tagflow.sources import queries, tables
from tagflow.sources.zones import scan_landing
from tests.faults import InjectedFailure, stop_at_move
from tests.rows import (
    NOON,
    to_multiset,
    list_data_files,
    make_df,
    make_post,
    records,
    make_df_from_tuples,
    parse_utc,
    values,
)


def test_collect_appends_unpartitioned_files_and_preserves_existing_files(
    spark, landing
):
    posts_df = make_df(
        spark, [make_post(post_id, "#gripe #asma") for post_id in range(100)]
    )
    collect.collect_job(posts_df, landing, "#Gripe")
    initial_files = list_data_files(landing)
    collect.collect_job(posts_df, landing, "gripe", since=97)

    assert len(initial_files) == 5
    assert initial_files < list_data_files(landing)
    assert all(file.parent == Path() for file in list_data_files(landing))
    assert spark.read.parquet(landing).schema == LANDING
    assert values(scan_landing(spark, landing), "user_id") == sorted(
        [*range(100), 98, 99]
    )


def test_collect_without_matches_writes_empty_table(spark, landing):
    collect.collect_job(make_df(spark, [make_post(1, "#gripezinha")]), landing, "gripe")
    assert spark.read.parquet(landing).schema == LANDING
    assert scan_landing(spark, landing).isEmpty()


@pytest.mark.parametrize(
    "arguments", [{"keywords": "dor forte"}, {"keywords": []}, {"cap": 0}]
)
def test_collect_rejects_invalid_arguments_before_writing(spark, landing, arguments):
    with pytest.raises(ValueError):
        collect.collect_job(make_df(spark, []), landing, **arguments)
    assert not Path(landing).exists()


def test_collect_pages_rejects_zero_cap(spark, awkward_dir, landing):
    with pytest.raises(ValueError):
        collect.collect_pages(
            spark, tables.table_path(awkward_dir, "search_pages"), landing, cap=0
        )


def test_invalid_lines_are_quarantined_unchanged(spark, awkward_dir, landing, tmp_path):
    collect.collect_lines(
        tables.post_lines(spark, awkward_dir), landing, str(tmp_path / "rejects")
    )
    rejects = to_multiset(spark.read.parquet(str(tmp_path / "rejects")))
    assert rejects and rejects == to_multiset(
        queries.quarantine_json_lines(spark, awkward_dir)
    )


def test_serve_requests_writes_rows_for_each_valid_request(spark, landing):
    posts = [
        make_post(1, "#gripe", NOON + timedelta(2)),
        make_post(2, "#gripe #asma"),
        make_post(3, "#gripe", None),
    ]
    requests = [
        (1, "gripe", None),
        (2, "gripe", "1"),
        (3, "#GRIPE", "2024-03-11"),
        (4, "asma", "ontem"),
    ]
    duplicate_request = (5, "gripe", "1")
    requests_df = make_df_from_tuples(
        spark,
        [*requests, duplicate_request],
        "request_id long, keyword string, lower_bound string",
    )
    collect.serve_requests(make_df(spark, posts), requests_df, landing, cap=2)
    assert spark.read.parquet(landing).schema == LANDING
    assert values(scan_landing(spark, landing), "user_id") == sorted(
        [1, 2] + [2, 3] + [1] + [2, 3]
    )


@pytest.mark.parametrize("moves", [0, 1])
def test_incremental_retry_does_not_skip_or_duplicate_posts(spark, landing, moves):
    posts_df = make_df(
        spark,
        [
            make_post(1, "#gripe"),
            make_post(2, "#asma"),
            make_post(3, "#gripe"),
            make_post(4, "#gripe"),
        ],
    )
    collect.collect_new_posts(posts_df.filter("id = 3"), landing)
    with pytest.raises(InjectedFailure), stop_at_move(moves):
        collect.collect_new_posts(posts_df, landing)
    collect.collect_new_posts(posts_df, landing)
    assert values(spark.read.parquet(landing), "user_id") == [2, 3, 4]


def test_backfill_rerun_overwrites_only_requested_months(spark, landing):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    posts = [
        make_post(month, "#gripe", parse_utc(f"2024-0{month}-15"))
        for month in (1, 2, 3)
    ]
    monthly_backfill(make_df(spark, posts), landing, january, march, bounded=True)
    monthly_backfill(
        make_df(spark, [make_post(9, "#gripe")]), landing, february, march, bounded=True
    )
    landing_df = scan_landing(spark, landing, LANDING_BY_RUN)
    assert to_multiset(landing_df, "run_date", "user_id") == {
        (january, 1): 1,
        (march, 9): 1,
    }


def test_batch_rows_are_evenly_distributed_across_files(spark, data_dir):
    landing_df = tables.landing_posts(spark, data_dir)
    row_counts = {1: landing_df.filter("run_date < '2024-01-01'").count()}
    row_counts[2] = landing_df.count() - row_counts[1]
    batches = records(queries.spread_landing_files(spark, data_dir))
    assert {row["batch_no"]: row["row_count"] for row in batches} == {
        batch_no: n for batch_no, n in row_counts.items() if n
    }
    for batch in batches:
        assert batch["file_count"] == 5
        assert batch["largest_file_rows"] - batch["smallest_file_rows"] <= 5
