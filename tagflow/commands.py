"""Registry mapping CLI command names to library functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tagflow.models import forecast, segments, suggest, terms, topics
from tagflow.plans import backfill, collect, deliver, erase, load, monthly, upkeep
from tagflow.reports import (
    audience,
    content,
    coverage,
    estimates,
    landing_quality,
    network,
    places,
    profiles,
    spread,
    tags,
    volume,
)
from tagflow.sources import catalog
from tagflow.streaming.audience import count_window_authors
from tagflow.streaming.collect import collect_stream
from tagflow.streaming.delivery import incremental_delivery
from tagflow.streaming.profiles import track_profiles
from tagflow.streaming.sessions import track_sessions
from tagflow.streaming.volume import count_hours, summarise_days


def run_sql(
    spark: SparkSession,
    statement: str,
    values: Sequence[str] = (),
    publish: Sequence[str] = (),
) -> DataFrame:
    """Run a SQL statement on the published tables.

    Each `values` entry has the form name=text and binds the `:name` parameter. Each `publish` entry has the form
    table=folder and is registered in the catalog first, which is required for sessions without a metastore.
    """
    for table, delivery_path in _parse_key_value_pairs(publish).items():
        catalog.publish(spark, table, delivery_path)
    return catalog.run_catalog_sql(spark, statement, _parse_key_value_pairs(values))


def _parse_key_value_pairs(assignments: Sequence[str]) -> dict[str, str]:
    return dict(assignment.split("=", 1) for assignment in assignments)


JOBS: dict[str, Callable] = {
    "run": monthly.run_pipeline,
    "collect": collect.collect_job,
    "collect-new": collect.collect_new_posts,
    "collect-pages": collect.collect_pages,
    "collect-lines": collect.collect_lines,
    "collect-requests": collect.serve_requests,
    "backfill": backfill.monthly_backfill,
    "deliver": deliver.delivery_job,
    "deliver-new": incremental_delivery,
    "deliver-keyed": deliver.merge_keyed_batch,
    "publish": catalog.publish,
    "publish-portuguese": catalog.publish_portuguese_view,
    "sql": run_sql,
    "compact": upkeep.compact,
    "redeliver": upkeep.redeliver_month,
    "reconcile": upkeep.reconcile,
    "take-over-delivery": upkeep.take_over_delivery,
    "erase-authors": erase.erase_authors,
    "load-archive": load.load_archive,
}

# These commands read their input directory as a streaming source.
STREAMS: dict[str, Callable] = {
    "stream-collect": collect_stream,
    "stream-hourly-counts": count_hours,
    "stream-daily-summary": summarise_days,
    "stream-sliding-authors": count_window_authors,
    "stream-author-sessions": track_sessions,
    "stream-author-profiles": track_profiles,
}

REPORTS: dict[str, Callable] = {
    report.__name__.replace("_", "-"): report
    for report in (
        volume.monthly_hashtag_counts,
        volume.calendar_rollup,
        volume.daily_hashtag_series,
        volume.monthly_share_and_growth,
        volume.surge_episodes,
        volume.hashtag_lead_lag,
        places.top_locations,
        places.location_hotspots,
        audience.top_authors,
        audience.audience_reach,
        audience.audience_overlap,
        audience.author_concentration,
        audience.author_retention,
        audience.hashtag_progression,
        profiles.author_profile_history,
        profiles.follower_growth,
        tags.newest_posts_per_tag,
        tags.trending_tags,
        tags.companion_tags,
        tags.tag_spelling_variants,
        tags.frequent_tag_sets,
        tags.tag_clusters,
        content.distinctive_words,
        content.most_mentioned,
        content.shared_link_hosts,
        spread.most_reposted,
        spread.repost_cascades,
        spread.coordinated_posting,
        network.mention_influence,
        network.mention_communities,
        network.repost_reach_hops,
        coverage.search_funnel,
        coverage.missed_keyword_posts,
        coverage.hashtag_language_mix,
        coverage.page_coverage_audit,
        coverage.arrival_delay_report,
        landing_quality.landing_repeat_audit,
        landing_quality.landing_column_profile,
        estimates.approx_rolling_authors,
        estimates.approx_follower_quantiles,
        estimates.approx_frequent_tags,
        estimates.review_sample,
        suggest.suggest_hashtag,
        forecast.forecast_daily_volume,
        segments.author_segments,
        topics.post_topics,
        terms.similar_terms,
    )
}
