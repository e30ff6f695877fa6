"""Boundary tests for reports, using rows on either side of each threshold and hand-computed expected results."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from tagflow.reports.audience import author_concentration, hashtag_progression
from tagflow.reports.coverage import arrival_delay_report
from tagflow.reports.landing_quality import landing_repeat_audit
from tagflow.reports.places import location_hotspots
from tagflow.reports.profiles import author_profile_history
from tagflow.reports.spread import coordinated_posting, repost_cascades
from tagflow.reports.volume import hashtag_lead_lag, surge_episodes
from tagflow.schemas import LANDING, LANDING_BY_RUN
from tests.rows import (
    NOON,
    to_multiset,
    make_df,
    make_landing_row,
    make_post,
    parse_utc,
)

MONDAY = date(2024, 1, 1)
TICK = timedelta(microseconds=1)


def day(offset):
    return MONDAY + timedelta(offset)


def at_minute(offset):
    return NOON + timedelta(minutes=offset)


def make_daily_author_rows(hashtag, daily_counts):
    return [
        make_landing_row(author, hashtag, day(offset))
        for offset, author_count in daily_counts.items()
        for author in range(author_count)
    ]


def test_surge_requires_28_prior_days_three_authors_and_over_twice_the_mean(spark):
    rows = [
        *make_daily_author_rows("TOO EARLY", {27: 9}),
        *make_daily_author_rows("TOO FEW", {30: 2}) * 3,
        *make_daily_author_rows("JUST TWICE", {0: 42, 28: 3}),
        *make_daily_author_rows("FORGOTTEN", {0: 42, 29: 3}),
        *make_daily_author_rows("RUN", {0: 41, 28: 3, 29: 5, 30: 5, 32: 3}),
    ]
    assert to_multiset(surge_episodes(make_df(spark, rows, LANDING))) == {
        ("FORGOTTEN", day(29), day(29), 1, 3, 3, day(29)): 1,
        ("RUN", day(28), day(30), 3, 13, 5, day(29)): 1,
        ("RUN", day(32), day(32), 1, 3, 3, day(32)): 1,
    }


def test_lead_lag_correlation_requires_three_days_and_variance_in_both_series(spark):
    rows = make_daily_author_rows("A", {0: 1, 1: 3, 2: 2}) + make_daily_author_rows(
        "B", {1: 2, 2: 6, 3: 4}
    )
    rows += make_daily_author_rows("FLAT", dict.fromkeys(range(4), 2))
    actual = {
        row[:3]: row[3:]
        for row in to_multiset(hashtag_lead_lag(make_df(spark, rows, LANDING)))
    }
    assert len(actual) == 6 * 15
    assert actual["A", "B", 1] == (3, pytest.approx(1))
    assert actual["A", "B", 0] == actual["B", "A", 0] == (4, 0)
    assert [actual["A", "B", 2], actual["A", "B", 4], actual["A", "FLAT", 0]] == [
        (2, None),
        (0, None),
        (4, None),
    ]


def test_volume_reports_cover_full_range_between_min_and_max_dates(spark):
    outlier_rows = [
        make_landing_row(1, "STRAY", date.min),
        make_landing_row(1, "STRAY", date.max),
    ]
    df = make_df(
        spark,
        make_daily_author_rows("A", {0: 3})
        + make_daily_author_rows("B", {2: 1})
        + outlier_rows,
        LANDING,
    )
    assert to_multiset(surge_episodes(df)) == {
        ("A", day(0), day(0), 1, 3, 3, day(0)): 1
    }
    actual = {row[:3]: row[3:] for row in to_multiset(hashtag_lead_lag(df))}
    assert actual["A", "B", 2] == (3_652_057, pytest.approx(1))
    assert actual["A", "B", 0] == (3_652_059, pytest.approx(-1 / 3_652_058))


def test_coordinated_posting_requires_five_authors_within_fifteen_minutes_inclusive(
    spark,
):
    end_times = {
        "#a": at_minute(15),
        "#b": at_minute(15) + TICK,
        "sem tag": at_minute(1),
        "RT @ana: #c": at_minute(1),
    }
    times_by_text = {
        text: [
            at_minute(0),
            at_minute(1),
            at_minute(2),
            at_minute(3),
            end,
            at_minute(99),
        ]
        for text, end in end_times.items()
    }
    posts = [
        (text, created_at, author)
        for text, timestamps in times_by_text.items()
        for author, created_at in enumerate(timestamps)
    ]
    posts += [("#d", at_minute(0), author % 4) for author in range(9)]
    rows = [
        make_post(post_id, text, created_at, user={"id": author})
        for post_id, (text, created_at, author) in enumerate(posts)
    ]
    assert to_multiset(coordinated_posting(make_df(spark, rows))) == {
        ("#a", 5, at_minute(0), 6, 6): 1
    }


def test_repost_is_attributed_to_latest_prior_match_for_high_volume_account(spark):
    def make_news_post(post_id, text, **fields):
        return make_post(post_id, text, user={"id": 0, "screen_name": "News"}, **fields)

    rows = [
        make_news_post(10, "febre alta"),
        make_news_post(20, "febre alta"),
        make_news_post(30, "febre baixa"),
        make_news_post(40, "apagado"),
    ]
    rows += [
        make_news_post(40, "editado", fetched_at=at_minute(1)),
        *(make_news_post(-i, f"nota {i}") for i in range(500)),
    ]
    quotes = {
        5: "febre alta",
        15: "febre alta",
        25: "febre…",
        35: "febre…",
        36: "febre alta",
    }
    quotes |= {37: "febre", 45: "apagado"}
    rows += [
        make_post(post_id, f"RT @nEWS: {quote}", at_minute(post_id))
        for post_id, quote in quotes.items()
    ]
    assert to_multiset(
        repost_cascades(make_df(spark, [*rows, make_post(50, "RT @outra: febre alta")]))
    ) == {
        (10, 1, 1, at_minute(15), at_minute(15)): 1,
        (20, 2, 2, at_minute(25), at_minute(36)): 1,
        (30, 1, 1, at_minute(35), at_minute(35)): 1,
    }


def test_arrival_delays_round_down_and_percentile_ranks_round_up(spark):
    rows = [
        make_post(post_id, "", fetched_at=NOON + timedelta(seconds=post_id + 1) - TICK)
        for post_id in range(1, 22)
    ]
    month_end = parse_utc("2024-02-01") - TICK
    next_month = parse_utc("2024-02-01")
    rows += [
        make_post(1, "", fetched_at=at_minute(9)),
        make_post(30, "", None),
        make_post(31, "", month_end, fetched_at=next_month),
    ]
    rows += [make_post(32, "", month_end, fetched_at=month_end - TICK)]
    expected = [
        (date(2024, 3, 1), 21, 0, 11, 20, 21),
        (date(2024, 1, 1), 2, 1, -1, 0, 0),
    ]
    assert to_multiset(arrival_delay_report(make_df(spark, rows))) == Counter(expected)


@pytest.mark.parametrize(
    ("authors", "top_rows", "gini_sum"), [(100, 4, 394), (101, 6, 398)]
)
def test_top_one_percent_includes_second_author_at_101_authors(
    spark, authors, top_rows, gini_sum
):
    rows = [
        make_landing_row(author, "A") for author in [*range(authors), 0, 0, 0, 1, None]
    ]
    total = authors + 4
    ((_, *actual),) = to_multiset(author_concentration(make_df(spark, rows, LANDING)))
    assert actual == pytest.approx(
        [authors, total, 4 / total, top_rows / total, gini_sum / (authors * total)]
    )


def test_hotspot_requires_three_authors_and_twice_the_expected_count(spark):
    author_counts = {"JUST TWICE": (3, 3), "TOO FEW": (2, 2), "ONE SIDE": (4, 3)}
    rows = [
        make_landing_row(author, hashtag, created_date, user_location=location)
        for hashtag, counts in author_counts.items()
        for author_count, created_date, location in zip(
            counts, [day(6), day(7)], [" Natal , RN", "RECIFE"], strict=True
        )
        for author in range(author_count)
    ]
    assert to_multiset(
        location_hotspots(make_df(spark, rows * 2, LANDING)).drop("lift")
    ) == {
        ("JUST TWICE", day(0), "natal", 3, 1.5): 1,
        ("JUST TWICE", day(7), "recife", 3, 1.5): 1,
        ("ONE SIDE", day(7), "recife", 3, 9 / 7): 1,
    }


def test_hashtag_progression_requires_gap_of_one_to_fourteen_days(spark):
    gaps = [(1, 0), (2, 1), (2, 5), (3, 14), (4, 15)]
    rows = make_daily_author_rows("A", {0: 5}) + [
        make_landing_row(author, "B", day(gap)) for author, gap in gaps
    ]
    assert to_multiset(hashtag_progression(make_df(spark, rows * 2, LANDING))) == {
        ("A", "B", 2, 2, 7.5): 1
    }


def test_profile_history_versions_every_change_including_reverts_and_null_to_empty(
    spark,
):
    snapshots = [(0, "ignored"), (0, None), (1, None), (2, ""), (3, None)]
    rows = [
        make_post(
            post_id,
            "",
            fetched_at=at_minute(minute),
            user={"id": 1, "screen_name": "ana", "location": location},
        )
        for post_id, (minute, location) in enumerate(snapshots)
    ]
    assert to_multiset(author_profile_history(make_df(spark, rows))) == {
        (1, 1, "ana", None, None, at_minute(0), at_minute(2), 2): 1,
        (1, 2, "ana", None, "", at_minute(2), at_minute(3), 1): 1,
        (1, 3, "ana", None, None, at_minute(3), None, 1): 1,
    }


def test_landing_repeat_audit_rejects_null_run_date(spark):
    with pytest.raises(SparkRuntimeException, match="no run_date"):
        landing_repeat_audit(
            make_df(spark, [make_landing_row(1, "A", run_date=None)], LANDING_BY_RUN)
        ).collect()
