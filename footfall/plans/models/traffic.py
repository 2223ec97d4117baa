"""Forecast one week of hourly traffic per source."""

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from footfall.catalog import job
from footfall.functions.clock import HOUR, time_bucket_index, moment, window_start
from footfall.functions.columns import alias_columns
from footfall.operators.joins import union_by_name
from footfall.operators.ranking import count_by, sum_counts_by
from footfall.plans.models.holdout import get_default_cutoff
from footfall.sources.event_table import read_events
from footfall.sources.storage import materialise

HOURS_PER_WEEK = 7 * 24

# Exponential decay over the full history: each week's weight relative to the following week.
DECAY_FACTOR = 0.8

# Ridge penalty that shrinks the trend towards zero, more strongly when the history is short.
_TREND_RIDGE = 0.5

# A trend fitted to a few weeks is unreliable, so levels are clipped to these multiples of the mean.
_TREND_LIMITS = (0.25, 2.0)


@job
def hourly_traffic_forecast(
    spark: SparkSession, data_dir: str, cut: datetime | None = None
) -> DataFrame:
    """Return forecast and actual event counts per source for the 168 hours from the cutoff."""
    return forecast_week(read_events(spark, data_dir), cut)


def forecast_week(events: DataFrame, cut: datetime | None = None) -> DataFrame:
    """Return one forecast row per hour for each source with events before the cutoff.

    The forecast is the source's level times the trend and weekly seasonality pooled across all
    sources, which is stable even for low-volume sources. It is then clipped to the source's own
    trend-adjusted range for that hour of the week, so high-volume sources keep their own pattern.
    """
    hour = window_start("processed_time", HOUR).alias("processed_time")
    hourly_counts = materialise(count_by(events, "source", hour))
    cut = cut or get_default_cutoff(hourly_counts)
    hour_offset = time_bucket_index("processed_time", HOUR) - time_bucket_index(
        moment(cut), HOUR
    )
    bucket_columns = alias_columns(
        week=floor(hour_offset / HOURS_PER_WEEK),
        slot=pmod(hour_offset, HOURS_PER_WEEK).cast("int"),
    )
    counts = hourly_counts.filter(hour_offset < HOURS_PER_WEEK).select(
        "source", *bucket_columns, "event_count"
    )
    history = counts.filter(col("week") < 0)
    first_hour = (
        history.agg(F.min(col("week") * HOURS_PER_WEEK + col("slot"))).first()[0] or -1
    )
    growth, seasonality = _fit_trend_and_seasonality(history, first_hour)

    # Number of past weeks that cover each hour of the week, and the sum of their decay weights.
    num_weeks = floor((col("slot") - first_hour) / HOURS_PER_WEEK)
    weight = F.pow(DECAY_FACTOR, -1 - col("week"))
    total_weight = (1 - F.pow(DECAY_FACTOR, num_weeks)) / (1 - DECAY_FACTOR)

    # Rescale each historical count to the trend level of the forecast week.
    scaled_count = col("event_count") * get(
        lit(growth), (col("week") + len(growth)).cast("int")
    )
    slots = explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    grid = history.select("source").distinct().withColumn("slot", slots)
    slot_stats = (
        union_by_name(counts, grid)
        .groupBy("source", "slot")
        .agg(
            *alias_columns(
                in_grid=bool_or(isnull("week")),
                actual_count=zeroifnull(
                    F.sum(when(col("week") == 0, col("event_count")))
                ),
                mean=zeroifnull(try_divide(F.sum(weight * scaled_count), total_weight)),
                low=when(
                    F.count(scaled_count) == num_weeks, F.min(scaled_count)
                ).otherwise(0.0),
                high=zeroifnull(F.max(scaled_count)),
            )
        )
        .filter("in_grid")
    )
    pooled_forecast = F.sum("mean").over(Window.partitionBy("source")) * get(
        lit(seasonality), col("slot")
    )
    return slot_stats.select(
        "source",
        *alias_columns(
            hour_start=moment(cut) + lit(HOUR) * col("slot"),
            actual_count="actual_count",
            forecast_count=F.round(least(greatest(pooled_forecast, "low"), "high"), 6),
        ),
    )


def _fit_trend_and_seasonality(
    history: DataFrame, first_hour: int
) -> tuple[list[float], list[float]]:
    """Return the growth from each past week to the forecast week, and each hour's weekly share.

    Both are fitted on hourly totals across all sources, so at most one row per hour is collected
    to the driver. A partial first week is weighted by the share of weekly traffic it covers.
    """
    weeks = np.arange(first_hour // HOURS_PER_WEEK, 0)
    totals = np.zeros((len(weeks), HOURS_PER_WEEK))
    for week, slot, count in sum_counts_by(history, "week", "slot").collect():
        totals[week, slot] = count
    if not totals.any():
        return [1.0], [0.0] * HOURS_PER_WEEK
    decay_weights = DECAY_FACTOR ** (-1.0 - weeks)
    observed_mask = (
        np.add.outer(weeks * HOURS_PER_WEEK, range(HOURS_PER_WEEK)) >= first_hour
    )
    hourly_means = (
        decay_weights @ totals / np.maximum(decay_weights @ observed_mask, 1)
    ).reshape(7, 24)
    seasonality = (
        np.outer(hourly_means.sum(axis=1), hourly_means.sum(axis=0)).ravel()
        / hourly_means.sum() ** 2
    )

    # Fit a weighted linear trend to the weekly levels (each week's total divided by its coverage).
    weights = decay_weights * (observed_mask @ seasonality)
    weighted_levels = decay_weights * totals.sum(axis=1) / hourly_means.sum()
    offsets = np.append(weeks, 0) - np.average(weeks, weights=weights)
    slope = (
        weighted_levels @ offsets[:-1] / (weights @ offsets[:-1] ** 2 + _TREND_RIDGE)
    )
    levels = np.clip(
        weighted_levels.sum() / weights.sum() + slope * offsets, *_TREND_LIMITS
    )
    return (levels[-1] / levels[:-1]).tolist(), seasonality.tolist()
