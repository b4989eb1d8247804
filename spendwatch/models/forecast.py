"""Forecast a week of hourly transaction counts as a baseline for detecting gaps and bursts."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lit,
    make_dt_interval,
    pmod,
    try_divide,
)

from spendwatch.functions.times import floor_time, time_literal
from spendwatch.operators.cleaning import deduplicate_transactions
from spendwatch.sources.tables import read_feed

FORECAST_START = date(2026, 7, 6)

_WEEK_HOURS = 7 * 24


def forecast_week(feed: DataFrame, start: date, training_weeks: int = 5) -> DataFrame:
    """Return expected and actual counts for each of the 168 hours from ``start``.

    Each forecast is the weekday's mean volume times that hour of day's share of all traffic. Both
    are estimated over the preceding ``training_weeks``, using only files dated before ``start``.
    This needs 7 + 24 estimates instead of 168, so it is stable at low volumes.
    """
    start_time = time_literal(datetime.combine(start, time.min))
    elapsed = floor_time(col("fecha_hora"), minutes=60) - start_time
    hour_offset = col("hour")
    counts = (
        deduplicate_transactions(feed, "fecha_archivo", "fecha_hora")
        .withColumn("hour", elapsed.cast("interval hour").cast("bigint"))
        .where(hour_offset.between(-training_weeks * _WEEK_HOURS, _WEEK_HOURS - 1))
        .groupBy(pmod(hour_offset, lit(_WEEK_HOURS)).alias("slot"))
        .agg(
            count_if((hour_offset < 0) & (col("fecha_archivo") < start)).alias("seen"),
            count_if(hour_offset >= 0).alias("actual_count"),
        )
    )
    slots = feed.sparkSession.range(_WEEK_HOURS).toDF("slot")
    hourly_counts = slots.join(counts, "slot", "left").fillna(0)

    weekday_window = Window.partitionBy(floor(col("slot") / 24))
    hour_window = Window.partitionBy(col("slot") % 24)
    hour_share = try_divide(
        F.sum("seen").over(hour_window), F.sum("weekday_seen").over(hour_window)
    )
    expected = coalesce(col("weekday_seen") / training_weeks * hour_share, lit(0.0))
    return hourly_counts.withColumn(
        "weekday_seen", F.sum("seen").over(weekday_window)
    ).select(
        (start_time + make_dt_interval(hours=col("slot").cast("int"))).alias(
            "hour_start"
        ),
        "actual_count",
        expected.alias("expected_count"),
    )


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly counts in the feed's last week with a forecast from the prior five weeks."""
    return forecast_week(read_feed(spark, data_dir), FORECAST_START)
