"""Test that every predefined query with an exact result matches its reference SQL."""

import pytest

from tagflow.operators import queries as operators
from tagflow.plans import queries as plans
from tagflow.reports import queries as reports
from tagflow.sources import queries as sources
from tagflow.streaming import queries as streaming
from tests.comparison import assert_query_matches, find_queries_with_sql

QUERIES = find_queries_with_sql(operators, sources, plans, reports, streaming)
CAPPED_QUERIES = [
    operators.capped_matches,
    plans.collect_watch_list,
    plans.collect_from_pages,
    plans.collect_from_json_lines,
    plans.collect_requests,
    plans.collect_since_last_id,
    plans.backfill_overlapping,
    plans.backfill_by_month,
    plans.catch_up_missed_runs,
    reports.search_funnel,
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(spark, query, data_dirs):
    assert_query_matches(spark, query, data_dirs)
