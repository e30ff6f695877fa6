"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date

import pytest

from tagflow.operators import queries as operators
from tagflow.operators.search import search_posts
from tagflow.plans.deliver import delivery_job
from tagflow.reports import queries as reports
from tagflow.sources import catalog
from tagflow.sources import queries as sources
from tagflow.sources.tables import raw_posts, table_path


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_details(plan, label):
    return " ".join(re.findall(rf"^{label}: (.*)$", plan, flags=re.MULTILINE))


def test_search_pushes_down_language_and_time_filters(spark, sample_dir, plan_of):
    result_df = search_posts(
        raw_posts(spark, sample_dir), "covid19", date(2023, 7, 1), cap=10
    )
    pushed_filters = extract_plan_details(plan_of(result_df), "PushedFilters")
    assert "EqualTo(lang,pt)" in pushed_filters
    assert "GreaterThanOrEqual(created_at,2024-" in pushed_filters


def test_monthly_counts_prune_nested_fields_and_do_not_shuffle_text(
    spark, sample_dir, plan_of
):
    plan = plan_of(reports.monthly_hashtag_counts(spark, sample_dir))
    assert "user:struct<id:bigint>" in extract_plan_details(plan, "ReadSchema")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert shuffle_inputs
    assert not any("full_text" in columns for columns in shuffle_inputs)


def test_page_audit_prunes_posts_to_id_field(spark, sample_dir, plan_of):
    read_schema = extract_plan_details(
        plan_of(reports.page_coverage_audit(spark, sample_dir)), "ReadSchema"
    )
    assert "posts:array<struct<id:bigint>>" in read_schema
    assert "full_text" not in read_schema


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 100, Partial" in plan_of(
        reports.newest_posts_per_tag(spark, sample_dir)
    )


def test_sql_hashtag_filter_prunes_partitions(
    spark, sample_dir, delivery, table, plan_of
):
    delivery_job(spark, table_path(sample_dir, "landing_posts"), delivery)
    catalog.publish(spark, table, delivery)
    result_df = catalog.run_catalog_sql(
        spark, f"SELECT user_id FROM {table} WHERE hashtag = :tag", {"tag": "GRIPE"}
    )
    assert "= GRIPE" in extract_plan_details(plan_of(result_df), "PartitionFilters")


@pytest.mark.parametrize(
    "query",
    [
        sources.scan_json_lines,
        operators.fan_out_keywords,
        reports.hashtag_lead_lag,
        reports.audience_overlap,
        reports.hashtag_progression,
        reports.companion_tags,
        reports.missed_keyword_posts,
    ],
)
def test_plan_has_no_cartesian_products_nested_loops_or_python_udfs(
    spark, sample_dir, plan_of, query
):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InPandas", plan_of(query(spark, sample_dir))
    )
