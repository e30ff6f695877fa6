"""Test the operators that replace plain windows, joins and loops against brute-force references."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException, ArithmeticException
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, isnull, lit, spark_partition_id
from pyspark.sql.types import StructType

from tagflow.operators import baskets, cap, joins, ranking
from tagflow.operators.flatten import enforce_schema
from tagflow.operators.running import (
    add_row_index,
    assign_range_slices,
    add_running_aggregate,
)
from tagflow.operators.search import (
    explode_by_keyword,
    filter_hashtag,
    filter_since,
    search_posts,
)
from tagflow.sources.scratch import materialize, get_table_size_bytes
from tagflow.sources.tables import raw_posts
from tests.rows import (
    NOON,
    to_multiset,
    make_df,
    make_post,
    records,
    make_df_from_tuples,
    values,
)


@pytest.mark.parametrize("n", [3, 150, 1_500])
def test_top_per_group(spark, n):
    rows = [(None if i % 3 else "a", i * 7919 % 5_003) for i in range(5_000)]
    df = make_df_from_tuples(spark, rows, "key string, value int").repartition(4)
    expected = Counter(
        (key, value, rank)
        for key in ("a", None)
        for rank, value in enumerate(
            sorted(value for group, value in rows if group == key)[:n], start=1
        )
    )
    assert to_multiset(ranking.top_per_group(df, ["key"], ["value"], n)) == expected


def test_deduplication_keeps_latest_record_including_nulls(spark):
    rows = [
        make_post(1, "antes"),
        make_post(1, None, fetched_at=NOON + timedelta(1)),
        make_post(2, "só"),
        make_post(2, "só"),
    ]
    assert to_multiset(ranking.get_latest_posts(make_df(spark, rows), "full_text")) == {
        (1, None): 1,
        (2, "só"): 1,
    }


def test_running_sums_carry_across_range_slices_of_skewed_key(spark):
    rng = Random(0)
    rows = [
        (rng.choice("aaaab"), rng.randrange(300), rng.randrange(-5, 9))
        for _ in range(1_000)
    ]
    df = make_df_from_tuples(spark, rows, "key string, position int, value long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        sliced_df, _ = assign_range_slices(df, ["key"], ["position"])
        result_df = add_running_aggregate(
            df, "total", F.sum, "value", by=["key"], order=["position"]
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    def compute_running_sum(key, position):
        return sum(
            value
            for row_key, row_position, value in rows
            if row_key == key and row_position <= position
        )

    assert max(to_multiset(sliced_df.filter("key = 'a'"), "slice_no").values()) < 400
    assert to_multiset(result_df) == Counter(
        (key, position, value, compute_running_sum(key, position))
        for key, position, value in rows
    )


@pytest.mark.parametrize(
    "rare_every", [2, 150, 5_000], ids=["first look", "second look", "whole archive"]
)
def test_search_extends_lookback_for_rarest_keyword(spark, rare_every):
    rows = [
        make_post(
            post_id,
            "#gripe #asma" if post_id % rare_every == 0 else "#gripe",
            NOON + timedelta(hours=post_id),
        )
        for post_id in range(3_000)
    ]
    rows += [make_post(post_id, "#asma", created_at=None) for post_id in (-1, -2, -3)]
    rare_ids = [*range(0, 3_000, rare_every)][::-1] + [-1, -2, -3]
    expected = [("GRIPE", 2999), ("GRIPE", 2998), ("GRIPE", 2997)] + [
        ("ASMA", post_id) for post_id in rare_ids[:3]
    ]
    result_df = search_posts(make_df(spark, rows), ["gripe", "asma"], cap=3)
    assert to_multiset(result_df, "hashtag", "id") == Counter(expected)


def test_search_prunes_rows_before_ranking_with_inactive_and_unmatched_keywords(spark):
    texts = ["#gripe" if i < 3_000 else "#asma" for i in range(6_000)]
    rows = [
        make_post(post_id, text, NOON + timedelta(minutes=10 * post_id))
        for post_id, text in enumerate(texts)
    ]
    with patch.object(cap, "top_per_group", wraps=ranking.top_per_group) as rank_spy:
        result_df = search_posts(
            make_df(spark, rows), ["gripe", "asma", "dengue"], cap=10
        )
    assert values(result_df, "id") == [*range(2_990, 3_000), *range(5_990, 6_000)]
    assert rank_spy.call_args.args[0].count() == 24


def test_similar_items_include_all_pairs_from_large_baskets(spark):
    items = [str(i) for i in range(1_500)]
    baskets_df = baskets.count_baskets(
        make_df_from_tuples(spark, [(items,), ([*items, "x"],)], "tags array<string>"),
        "tags",
    )
    assert (
        baskets.find_similar_items(baskets_df, min_shared=2, one_in=10).count()
        == 1_500 * 1_499 // 2
    )


def test_frequent_itemsets_span_blocks_of_large_basket(spark, monkeypatch):
    monkeypatch.setattr(baskets, "_ITEMS_PER_BLOCK", 3)
    baskets_df = baskets.count_baskets(
        make_df_from_tuples(
            spark, [([*"abcdefghij"],), ([*"bcdefghijk"],)], "tags array<string>"
        ),
        "tags",
    )
    actual = Counter(
        tuple(sorted(row["items"]))
        for row in baskets.find_frequent_itemsets(baskets_df, 2, max_size=4).collect()
    )
    assert actual == Counter(
        items for size in (2, 3, 4) for items in combinations("bcdefghij", size)
    )


def test_enforce_schema_rejects_double_to_integer_cast(spark):
    with pytest.raises(TypeError, match="follower_count"):
        enforce_schema(
            spark.sql("SELECT 1.9D AS follower_count"),
            StructType.fromDDL("follower_count int"),
        )


def test_cap_is_exact_when_all_matches_have_same_timestamp(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", 500)
    posts_df = make_df(
        spark, [make_post(post_id, "#gripe") for post_id in range(6_000)]
    ).repartition(4)
    assert values(search_posts(posts_df, "gripe", cap=200), "id") == list(
        range(5_800, 6_000)
    )


def test_explode_by_keyword_matches_union_of_individual_filters(spark, awkward_dir):
    posts_df = raw_posts(spark, awkward_dir)
    keywords = ["gripe", "asma", "saúde", "007"]
    expected = [
        (tag, post_id)
        for tag in keywords
        for post_id in values(filter_hashtag(posts_df, tag), "id")
    ]
    assert to_multiset(
        explode_by_keyword(posts_df, keywords), "keyword", "id"
    ) == Counter(expected)


def test_filter_since_requires_date_or_id(spark):
    with pytest.raises(TypeError):
        filter_since(make_df(spark, []), "2024-01-01")


def test_enforce_schema_rejects_overflow_and_missing_columns(spark):
    df = make_df_from_tuples(spark, [(2**31,)], "follower_count long")
    with pytest.raises(ArithmeticException):
        enforce_schema(df, StructType.fromDDL("follower_count int")).collect()
    with pytest.raises(AnalysisException, match="user_id"):
        enforce_schema(df)


@pytest.mark.parametrize(("limit", "is_marked"), [(2**20, True), (10, False)])
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, monkeypatch, capsys, limit, is_marked
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    joined_df = joins.join_lookup(spark.range(10), spark.range(3), "id")
    joined_df.explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_marked
    assert values(joined_df, "id") == [0, 1, 2]


@pytest.mark.parametrize(("rows", "letters"), [(8_000_000, 1), (10_000, 10_000)])
def test_large_highly_compressed_table_is_not_broadcast(spark, capsys, rows, letters):
    df = materialize(spark.range(rows).select(array(lit("a" * letters)).alias("texts")))
    assert get_table_size_bytes(df) < 2**20
    joins.broadcast_if_small(df).explain(extended=True)
    assert "broadcast" not in capsys.readouterr().out


def test_skewed_join_distributes_hot_and_null_keys_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 12)
    join_key = expr("CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END").alias("key")
    df = session.range(0, 3_000, 1, 30).select("id", join_key)
    joined_df = joins.join_skewed(df, df.groupBy("key").count(), "key", "count")
    assert to_multiset(joined_df.select("count")) == {
        (1_000,): 1_000,
        (1,): 1_000,
        (None,): 1_000,
    }
    assert (
        max(
            to_multiset(
                joined_df.select(spark_partition_id(), isnull("count"))
            ).values()
        )
        < 500
    )


def test_add_row_index_preserves_order_without_gaps(spark):
    indexed_df, row_count = add_row_index(
        spark.range(0, 1_000, 1, 9).filter("id % 7 = 0 AND id > 300"), "row_no"
    )
    assert to_multiset(indexed_df) == Counter(
        (value, index) for index, value in enumerate(range(301, 1_000, 7))
    )
    assert row_count == 100


@pytest.fixture(scope="module")
def item_lists():
    rng = Random(0)
    weights = [1 / rank for rank in range(1, 21)]
    return [
        sorted({*rng.choices("abcdefghijklmnopqrst", weights, k=i % 8)})
        for i in range(400)
    ]


@pytest.fixture(scope="module")
def basket_table(spark, item_lists):
    df = make_df_from_tuples(
        spark, [(items,) for items in item_lists], "letters array<string>"
    )
    return baskets.count_baskets(df, "letters")


def test_frequent_itemsets(basket_table, item_lists):
    counts = Counter(
        itemset
        for items in item_lists
        for size in (2, 3, 4)
        for itemset in combinations(items, size)
    )
    actual = records(
        baskets.find_frequent_itemsets(basket_table, min_weight=4, max_size=4)
    )
    expected = sorted((items, count) for items, count in counts.items() if count >= 4)
    assert (
        sorted((tuple(sorted(row["items"])), row["weight"]) for row in actual)
        == expected
    )


def test_similar_items(basket_table, item_lists):
    baskets_by_item = defaultdict(set)
    for basket_id, items in enumerate(item_lists):
        for item in items:
            baskets_by_item[item].add(basket_id)
    expected = [
        (a, b)
        for a, b in combinations(sorted(baskets_by_item), 2)
        if len(baskets_by_item[a] & baskets_by_item[b])
        >= max(2, len(baskets_by_item[a] | baskets_by_item[b]) / 10)
    ]
    actual = to_multiset(
        baskets.find_similar_items(basket_table, min_shared=2, one_in=10)
    )
    assert sorted(tuple(sorted(pair)) for pair in actual.elements()) == expected
