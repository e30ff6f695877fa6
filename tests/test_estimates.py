"""Tests comparing estimates and samples with exact results, including on inputs that exceed sketch capacity."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random
from statistics import mean

import regex

from tagflow.reports import estimates, queries
from tagflow.schemas import LANDING
from tagflow.sources.tables import landing_keyed, landing_posts, raw_posts
from tests.rows import to_multiset, make_df, make_landing_row, make_post, records


def group_by_hashtag_and_month(rows, column):
    groups = defaultdict(list)
    for row in rows:
        if row["created_date"] is not None:
            groups[row["hashtag"], row["created_date"].replace(day=1)].append(
                row[column]
            )
    return {key: sorted(values) for key, values in groups.items()}


def check_rolling_authors(result_df, rows):
    authors = defaultdict(set)
    for row in rows:
        if row["user_id"] is not None and row["created_date"] is not None:
            authors[row["hashtag"], row["created_date"]].add(row["user_id"])
    estimated = records(result_df)
    assert sorted((row["hashtag"], row["created_date"]) for row in estimated) == sorted(
        authors
    )
    for row in estimated:
        for column, window_days in (("authors_1d", 1), ("authors_28d", 28)):
            days = [
                row["created_date"] - timedelta(offset) for offset in range(window_days)
            ]
            exact_count = len(
                set().union(*(authors.get((row["hashtag"], day), ()) for day in days))
            )
            assert abs(row[column] - exact_count) <= max(2, 0.05 * exact_count)


def check_quantiles(result_df, rows):
    valid_rows = [
        row
        for row in rows
        if row.get("follower_count") is not None and row["follower_count"] >= 0
    ]
    groups = group_by_hashtag_and_month(valid_rows, "follower_count")
    estimated = {
        (row["hashtag"], row["month_start"]): row for row in records(result_df)
    }
    assert estimated.keys() == groups.keys()
    for key, follower_counts in groups.items():
        assert estimated[key]["row_count"] == len(follower_counts)
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            value = estimated[key][column]
            assert value in follower_counts
            assert bisect_left(follower_counts, value) <= (quantile + 0.005) * len(
                follower_counts
            )
            assert bisect_right(follower_counts, value) >= (quantile - 0.005) * len(
                follower_counts
            )


def check_frequent_tags(result_df, rows):
    tag_pattern = regex.compile(r"(?<![\p{L}\p{M}\p{N}_&])#([\p{L}\p{M}\p{N}_]+)")
    exact_counts = Counter(
        tag
        for row in rows
        for tag in set(tag_pattern.findall((row["full_text"] or "").lower()))
    )
    estimated_counts = dict(result_df.collect())
    total_count = exact_counts.total()
    assert {
        tag for tag, count in exact_counts.items() if count >= 0.002 * total_count
    } <= estimated_counts.keys()
    for tag, estimate in estimated_counts.items():
        assert exact_counts[tag] >= 0.001 * total_count
        assert abs(estimate - exact_counts[tag]) <= 0.001 * total_count


def test_rolling_authors(spark, data_dir):
    rows = records(landing_posts(spark, data_dir))
    check_rolling_authors(queries.approx_rolling_authors(spark, data_dir), rows)


def test_follower_quantiles(spark, data_dir):
    rows = records(landing_posts(spark, data_dir))
    check_quantiles(queries.approx_follower_quantiles(spark, data_dir), rows)


def test_frequent_tags(spark, data_dir):
    check_frequent_tags(
        queries.approx_frequent_tags(spark, data_dir),
        records(raw_posts(spark, data_dir)),
    )


def test_rolling_authors_and_quantiles_when_groups_exceed_sketch_capacity(spark):
    rng = Random(0)
    rows = [
        make_landing_row(
            rng.randrange(90_000),
            "GRIPE",
            date(2024, 1, day),
            follower_count=rng.randrange(10**6),
        )
        for day in (1, 28, 29)
        for _ in range(40_000)
    ]
    landing_df = make_df(spark, rows, LANDING)
    check_rolling_authors(estimates.approx_rolling_authors(landing_df), rows)
    check_quantiles(estimates.approx_follower_quantiles(landing_df), rows)


def test_frequent_tags_when_cardinality_exceeds_sketch_capacity(spark):
    rng = Random(0)
    rows = [
        make_post(post_id, f"#raro{post_id} #t{int(rng.paretovariate(0.5))}")
        for post_id in range(80_000)
    ]
    check_frequent_tags(estimates.approx_frequent_tags(make_df(spark, rows)), rows)


def test_review_sample_is_correctly_sized_uniform_and_deterministic(spark, data_dir):
    keyed_df = landing_keyed(spark, data_dir)
    groups = {
        key: sorted(set(ids))
        for key, ids in group_by_hashtag_and_month(records(keyed_df), "post_id").items()
    }
    sample = to_multiset(queries.review_sample(spark, data_dir))

    assert Counter(row[:2] for row in sample) == {
        key: min(50, len(ids)) for key, ids in groups.items()
    }
    assert all(
        count == 1 and row[3] == len(groups[row[:2]]) for row, count in sample.items()
    )
    assert (
        to_multiset(estimates.review_sample(keyed_df.union(keyed_df).repartition(3)))
        == sample
    )
    ranks = [(groups[row[:2]].index(row[2]) + 0.5) / row[3] for row in sample]
    assert not ranks or abs(mean(ranks) - 0.5) <= 1.5 / math.sqrt(len(ranks))
