"""Forecast daily volume per hashtag. Training days with no rows are handled analytically, never materialized."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    least,
    lit,
    pmod,
    shiftright,
    sort_array,
    when,
)

from tagflow.operators.series import compute_daily_counts
from tagflow.sources.scratch import materialize_with_metrics

_HALF_LIFE_DAYS = 14
_BASELINE_DAYS = 28
# Added to the numerator and denominator of each weekday factor to shrink it toward 1 when data is sparse.
_WEEKDAY_PRIOR_ROWS = 20
_DAYS_PER_WEEK = 7


def forecast_daily_volume(landed: DataFrame, days: int = 14) -> DataFrame:
    """Forecast the last `days` days from the preceding history, alongside a mean baseline and the actual counts.

    The forecast is a hashtag's exponentially weighted level multiplied by a weekday factor. Spikes are transient,
    so each day's count is clipped to about twice the trailing four-week median.
    """
    daily_counts = compute_daily_counts(landed, count("*").alias("actual_rows"))
    last_train_day = daily_counts.last_day - days
    num_train_days = max(last_train_day - daily_counts.first_day + 1, 0)
    age_days = last_train_day - col("day")
    weekday = pmod(age_days, lit(_DAYS_PER_WEEK))
    history, weekday_totals = materialize_with_metrics(
        daily_counts.table.filter(age_days >= 0).withColumn(
            "calm_rows", _clip_volume_spikes(daily_counts.first_day)
        ),
        *(
            coalesce(F.sum(when(weekday == i, col("calm_rows"))), lit(0))
            for i in range(_DAYS_PER_WEEK)
        ),
    )
    weekday_factors, weighted_days = _compute_weekday_factors(
        weekday_totals, num_train_days
    )
    weighted_volume = F.sum(F.pow(0.5, age_days / _HALF_LIFE_DAYS) * col("calm_rows"))
    levels = history.groupBy("hashtag").agg(
        (F.sum("actual_rows") / num_train_days).alias("baseline_rows"),
        (weighted_volume / weighted_days).alias("level"),
    )
    return (
        daily_counts.filled_from(last_train_day + 1)
        .join(levels, "hashtag", "left")
        .fillna(0)
        .withColumn("forecast_rows", col("level") * lit(weekday_factors)[weekday])
        .select(
            "hashtag", "created_date", "actual_rows", "baseline_rows", "forecast_rows"
        )
    )


def _clip_volume_spikes(first_day: int) -> Column:
    trailing_window = (
        Window.partitionBy("hashtag").orderBy("day").rangeBetween(1 - _BASELINE_DAYS, 0)
    )
    counts_desc = sort_array(
        collect_list("actual_rows").over(trailing_window), asc=False
    )
    window_days = least(col("day") - first_day + 1, lit(_BASELINE_DAYS))
    median_high, median_low = (
        coalesce(get(counts_desc, shiftright(n, 1)), lit(0))
        for n in (window_days - 1, window_days)
    )
    return least("actual_rows", median_high + median_low + 2)


def _compute_weekday_factors(
    weekday_totals: tuple[int, ...], num_train_days: int
) -> tuple[list[float], float]:
    """Return the weekday seasonality factors and the sum of decay weight times factor over all training days.

    Factors are relative to an average day. Each weekday is indexed by the age of its most recent training day,
    and its decay weights form a geometric series.
    """
    factors = []
    weighted_days = 0.0
    weekly_decay = 0.5 ** (_DAYS_PER_WEEK / _HALF_LIFE_DAYS)
    for weekday, observed_rows in enumerate(weekday_totals):
        num_weeks = len(range(weekday, num_train_days, _DAYS_PER_WEEK))
        expected_rows = sum(weekday_totals) * num_weeks / max(num_train_days, 1)
        factors.append(
            (observed_rows + _WEEKDAY_PRIOR_ROWS)
            / (expected_rows + _WEEKDAY_PRIOR_ROWS)
        )
        decay_weight_sum = (
            0.5 ** (weekday / _HALF_LIFE_DAYS)
            * (1 - weekly_decay**num_weeks)
            / (1 - weekly_decay)
        )
        weighted_days += factors[-1] * decay_weight_sum
    return factors, weighted_days
