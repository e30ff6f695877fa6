"""Predefined queries that train each model with default settings on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tagflow.models import forecast, segments, suggest, terms, topics
from tagflow.sources.tables import landing_posts, raw_posts


def suggest_hashtag(
    spark: SparkSession, data_dir: str, scored_from: date = date(2024, 4, 1)
) -> DataFrame:
    """Suggest a watched hashtag for each post on or after `scored_from`, training on earlier posts."""
    return suggest.suggest_hashtag(raw_posts(spark, data_dir), scored_from)


def forecast_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each hashtag's daily volume for the last two weeks, alongside the actual counts."""
    return forecast.forecast_daily_volume(landing_posts(spark, data_dir))


def author_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors into four segments."""
    return segments.author_segments(landing_posts(spark, data_dir))


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics for each hashtag with their monthly share."""
    return topics.post_topics(landing_posts(spark, data_dir))


def similar_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words and hashtags that appear in similar contexts to each watched keyword."""
    return terms.similar_terms(raw_posts(spark, data_dir))
