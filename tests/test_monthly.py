"""The monthly run across stops, retries and pauses."""

from collections import Counter
from dataclasses import replace
from datetime import date
from unittest.mock import DEFAULT, patch

import pytest

from tagflow.plans import monthly, upkeep
from tagflow.schemas import LANDING_BY_RUN
from tagflow.sources.zones import scan_landing
from tests.faults import InjectedFailure, stop_at_move
from tests.rows import to_multiset, make_df, make_post, parse_utc

FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)
MARCH_ROWS = Counter([(2, "GRIPE"), (3, "GRIPE"), (3, "ASMA")])


@pytest.fixture
def runs(spark, landing, delivery, table, tmp_path):
    posts = make_df(
        spark,
        [
            make_post(1, "#gripe", parse_utc("2024-02-10")),
            make_post(2, "#gripe"),
            make_post(3, "#asma #gripe"),
        ],
    )
    state = str(tmp_path / "state")
    return monthly.MonthlyRuns(
        posts, landing, delivery, state, table, files=1, retry_delay=0
    )


def collect_published_rows(runs):
    return to_multiset(runs.posts.sparkSession.table(runs.table), "user_id", "hashtag")


@pytest.mark.parametrize("moves", range(7))
def test_a_run_stopped_at_any_point_ends_like_an_undisturbed_one(spark, runs, moves):
    with pytest.raises(Exception, match="stopped on purpose"), stop_at_move(moves):
        replace(runs, retries=0).run(MARCH)
    assert not spark.catalog.tableExists(runs.table)
    runs.run(MARCH)
    assert collect_published_rows(runs) == MARCH_ROWS


def test_finished_stages_are_skipped(runs):
    runs.run(MARCH, through="deliver")
    assert runs.finished_stages(MARCH) == ["collect", "deliver"]
    with patch.multiple(
        monthly, overlapping_runs=DEFAULT, incremental_delivery=DEFAULT
    ) as stages:
        runs.run(MARCH)
    assert not any(stage.called for stage in stages.values())
    assert collect_published_rows(runs) == MARCH_ROWS


def test_a_stage_is_retried_three_times_and_the_next_one_waits_for_it(spark, runs):
    failing = patch.object(monthly, "incremental_delivery", side_effect=InjectedFailure)
    with failing as deliver, pytest.raises(InjectedFailure):
        runs.run(MARCH)
    assert deliver.call_count == 4
    assert runs.finished_stages(MARCH) == ["collect"]
    assert not spark.catalog.tableExists(runs.table)

    with patch.object(
        monthly,
        "publish",
        wraps=monthly.publish,
        side_effect=[InjectedFailure] * 3 + [DEFAULT],
    ):
        runs.run(MARCH)
    assert collect_published_rows(runs) == MARCH_ROWS


def test_catching_up_collects_only_what_is_due_and_survives_a_compaction(spark, runs):
    runs.run(MARCH)
    upkeep.compact(spark, runs.delivery)
    for _ in range(2):
        runs.catch_up(FEBRUARY, MARCH)
    assert collect_published_rows(runs) == MARCH_ROWS + MARCH_ROWS + Counter(
        [(1, "GRIPE")]
    )
    assert to_multiset(
        scan_landing(spark, runs.landing, LANDING_BY_RUN), "run_date"
    ) == {(MARCH,): 3, (FEBRUARY,): 4}
