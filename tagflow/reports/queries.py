"""Predefined queries that run each report with default settings on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tagflow.defaults import RESULT_CAP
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
from tagflow.sources.tables import (
    landing_keyed,
    landing_posts,
    read_page_outlines,
    raw_posts,
)


def monthly_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and authors per watched hashtag and month."""
    return volume.monthly_hashtag_counts(raw_posts(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and authors by hashtag, year, month and day, with subtotals."""
    return volume.calendar_rollup(landing_posts(spark, data_dir))


def daily_hashtag_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily time series for each hashtag."""
    return volume.daily_hashtag_series(landing_posts(spark, data_dir))


def monthly_share_and_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's monthly share, rank and growth."""
    return volume.monthly_share_and_growth(landing_posts(spark, data_dir))


def surge_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days with author counts well above the baseline."""
    return volume.surge_episodes(landing_posts(spark, data_dir))


def hashtag_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged correlations between the daily volumes of illness hashtags."""
    return volume.hashtag_lead_lag(landing_posts(spark, data_dir))


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations with the most authors per hashtag."""
    return places.top_locations(landing_posts(spark, data_dir))


def location_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations and weeks with unusually high author counts."""
    return places.location_hotspots(landing_posts(spark, data_dir))


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most active authors per hashtag."""
    return audience.top_authors(landing_posts(spark, data_dir))


def audience_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's potential monthly reach."""
    return audience.audience_reach(landing_posts(spark, data_dir))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the author overlap between pairs of hashtags."""
    return audience.audience_overlap(landing_posts(spark, data_dir))


def author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each hashtag's posts are among its most active authors."""
    return audience.author_concentration(landing_posts(spark, data_dir))


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute author retention per hashtag and monthly cohort."""
    return audience.author_retention(landing_posts(spark, data_dir))


def hashtag_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report author transitions from one illness hashtag to another within two weeks."""
    return audience.hashtag_progression(landing_posts(spark, data_dir))


def author_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each author's name, description and location."""
    return profiles.author_profile_history(raw_posts(spark, data_dir))


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's follower count by month."""
    return profiles.follower_growth(raw_posts(spark, data_dir))


def newest_posts_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the newest posts for each tag."""
    return tags.newest_posts_per_tag(raw_posts(spark, data_dir))


def trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags with the largest week-over-week increase in posts."""
    return tags.trending_tags(raw_posts(spark, data_dir))


def companion_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags that co-occur most often with each watched tag."""
    return tags.companion_tags(raw_posts(spark, data_dir))


def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spelling variants that a search for a tag would miss."""
    return tags.tag_spelling_variants(raw_posts(spark, data_dir))


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of tags that frequently appear in the same post."""
    return tags.frequent_tag_sets(raw_posts(spark, data_dir))


def tag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tags by co-occurrence."""
    return tags.tag_clusters(raw_posts(spark, data_dir))


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent words that are most distinctive of each hashtag."""
    return content.distinctive_words(landing_posts(spark, data_dir))


def most_mentioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most mentioned accounts per hashtag and month."""
    return content.most_mentioned(landing_posts(spark, data_dir))


def shared_link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hosts of the links shared under each hashtag."""
    return content.shared_link_hosts(landing_posts(spark, data_dir))


def most_reposted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most reposted messages per hashtag."""
    return spread.most_reposted(landing_posts(spark, data_dir))


def repost_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and time span of each repost cascade."""
    return spread.repost_cascades(raw_posts(spark, data_dir))


def coordinated_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical texts posted by many accounts within a 15-minute window."""
    return spread.coordinated_posting(raw_posts(spark, data_dir))


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by their influence in the mention graph."""
    return network.mention_influence(raw_posts(spark, data_dir))


def mention_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that mention each other."""
    return network.mention_communities(raw_posts(spark, data_dir))


def repost_reach_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure repost reach in hops from the most reposted account."""
    return network.repost_reach_hops(raw_posts(spark, data_dir))


def search_funnel(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2023, 7, 1),
    cap: int = RESULT_CAP,
) -> DataFrame:
    """Count the rows remaining after each search filter, per hashtag."""
    return coverage.search_funnel(raw_posts(spark, data_dir), since, cap=cap)


def missed_keyword_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report posts that mention a watched illness but do not match the search."""
    return coverage.missed_keyword_posts(raw_posts(spark, data_dir))


def hashtag_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each watched hashtag's posts by language label."""
    return coverage.hashtag_language_mix(raw_posts(spark, data_dir))


def page_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, retried and empty pages per saved search."""
    return coverage.page_coverage_audit(read_page_outlines(spark, data_dir))


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion latency of archived posts."""
    return coverage.arrival_delay_report(raw_posts(spark, data_dir))


def landing_repeat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new versus previously seen rows for each run."""
    return landing_quality.landing_repeat_audit(landing_posts(spark, data_dir))


def landing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, blank, negative and distinct values per run and column."""
    return landing_quality.landing_column_profile(landing_posts(spark, data_dir))


def approx_rolling_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 28-day distinct authors per hashtag."""
    return estimates.approx_rolling_authors(landing_posts(spark, data_dir))


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate follower count percentiles per hashtag and month."""
    return estimates.approx_follower_quantiles(landing_posts(spark, data_dir))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent tags with approximate counts."""
    return estimates.approx_frequent_tags(raw_posts(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of posts, stratified by hashtag and month."""
    return estimates.review_sample(landing_keyed(spark, data_dir))
