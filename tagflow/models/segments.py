"""Cluster authors into segments by their following, follower and post counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, least, lit, log1p

from tagflow.sources.scratch import materialize

_FEATURE_BY_COLUMN = {
    "following_count": "log_following",
    "follower_count": "log_followers",
    "user_post_count": "log_posts",
}


def author_segments(landed: DataFrame, segments: int = 4, seed: int = 0) -> DataFrame:
    """Assign each author a k-means `segment` based on their following, follower and post counts.

    The counts span orders of magnitude, so they are log-transformed. Rows with a null or negative count are
    dropped.
    """
    authors = materialize(
        landed.dropna(subset=["user_id", *_FEATURE_BY_COLUMN])
        .filter(least(*_FEATURE_BY_COLUMN) >= 0)
        .groupBy("user_id")
        .agg(
            *(
                log1p(F.max(count_col)).alias(feature_col)
                for count_col, feature_col in _FEATURE_BY_COLUMN.items()
            )
        )
    )
    if authors.isEmpty():
        return authors.withColumn("segment", lit(0))
    author_features = authors.withColumn(
        "features", array_to_vector(array(*_FEATURE_BY_COLUMN.values()))
    )
    model = KMeans(
        k=segments, seed=seed, tol=0.005, maxIter=100, predictionCol="segment"
    ).fit(author_features)
    return model.transform(author_features).drop("features")
