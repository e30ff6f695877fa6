"""Daily counts per hashtag and the date range they cover."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, explode, lit, sequence, unix_date

from tagflow.sources.scratch import materialize_with_metrics


class DailyCounts(NamedTuple):
    """Sparse counts per `hashtag` and `day` (days since the Unix epoch). Missing days count as 0.

    One outlier date can stretch the range to millions of days, so gaps are filled only when a result lists every day.
    """

    table: DataFrame
    first_day: int
    last_day: int

    def filled_from(self, first_day: int) -> DataFrame:
        """Return a row per hashtag and `created_date` from `first_day` to `last_day`, filling gaps with 0."""
        days = explode(sequence(lit(first_day), lit(self.last_day)))
        date_spine = self.table.select("hashtag").distinct().withColumn("day", days)
        filled = date_spine.join(self.table, ["hashtag", "day"], "left").fillna(0)
        return filled.withColumn("created_date", date_from_unix_date("day"))


def compute_daily_counts(landing_df: DataFrame, count_expr: Column) -> DailyCounts:
    """Compute the aliased aggregate `count_expr` per hashtag and day, skipping rows with a null date."""
    by_day = landing_df.dropna(subset="created_date").groupBy(
        "hashtag", unix_date("created_date").alias("day")
    )
    counts, (first_day, last_day) = materialize_with_metrics(
        by_day.agg(count_expr), F.min("day"), F.max("day")
    )
    return DailyCounts(counts, first_day or 0, last_day or 0)
