"""Detect spikes against a running baseline that flagged amounts never replace.

Whether a row is flagged depends on the rows flagged before it, but a hot customer can still be
split across tasks. In a block of rows spanning less than the horizon, the final baseline is
either the initial one or a *lasting* baseline: a row that every later row in the block exceeds by
the multiple. Lasting amounts grow geometrically, so a block has a few dozen at most, and scanning
only those rows yields the initial baseline of each slice.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count_if,
    first,
    lag,
    lead,
    least,
    lit,
    pmod,
    struct,
    when,
)

from spendwatch.functions.money import Number, to_cents, decimal_literal
from spendwatch.functions.times import ONE_MICROSECOND, to_epoch_micros
from spendwatch.operators.anchors import with_anchor
from spendwatch.operators.ordered import SLICE, OrderedGroups

_LARGEST_BIGINT = 2**63 - 1


def find_spikes_over_baseline(
    purchases: DataFrame, timelines: OrderedGroups, multiple: Number, horizon: timedelta
) -> DataFrame:
    """Return rows of at least ``multiple`` times a baseline amount no older than ``horizon``.

    Any other row becomes the new baseline. ``purchases`` must have a ``fecha_hora`` and a positive
    ``monto_usd``. Adds the ``baseline`` row and ``monto_anterior``, the preceding row's amount.
    """
    if multiple <= 1:
        raise ValueError("The multiple must be above 1")
    event_time = to_epoch_micros(F.col("fecha_hora"))
    cents = to_cents(F.col("monto_usd"))
    threshold = least(
        ceil(cents * decimal_literal(multiple)), lit(_LARGEST_BIGINT)
    ).cast("bigint")

    def assign_baselines(
        df: DataFrame, partition_cols: list[str], row_level: Column
    ) -> DataFrame:
        return with_anchor(
            df,
            partition_cols,
            timelines.sort_order(),
            at=event_time,
            until=event_time + horizon // ONE_MICROSECOND,
            level=row_level,
            bar=threshold,
            describe=struct(*purchases.columns),
        )

    sliced = timelines.sliced(purchases).withColumn("_latest", F.col("monto_usd"))
    if timelines.is_split:
        period_start = event_time - pmod(event_time, lit(horizon // ONE_MICROSECOND))
        hot = sliced.where(timelines.is_hot).withColumn("_period", period_start)
        hot_baselines = assign_baselines(
            _get_lasting_baselines(hot, timelines, cents, threshold),
            timelines.keys,
            F.col("_lowest"),
        )
        sliced = sliced.unionByName(_build_carry_over_rows(hot_baselines, timelines))
    with_previous = sliced.withColumn(
        "monto_anterior", lag("_latest").over(timelines.window())
    )
    candidates = _select_candidate_rows(
        with_previous.drop("_latest"),
        timelines,
        event_time,
        horizon // ONE_MICROSECOND,
        cents,
        threshold,
    )
    anchored = assign_baselines(candidates, timelines.partition(), F.col("_level"))
    return anchored.where(~F.col("is_anchor")).select(
        *purchases.columns, "monto_anterior", F.col("anchor").alias("baseline")
    )


def _select_candidate_rows(
    df: DataFrame,
    timelines: OrderedGroups,
    at: Column,
    horizon_micros: int,
    level: Column,
    bar: Column,
) -> DataFrame:
    """Filter to the rows that the baseline scan needs and add the ``_level`` it should compare.

    A run of flagged rows always starts with a spike over the immediately preceding row, the run's
    initial baseline. A row is therefore certain to be a baseline unless it is within the horizon
    of an initial baseline and meets the threshold of one. A certain baseline that starts no run is
    dropped, and the row after it is also a baseline.
    """
    window = timelines.window()
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    starts_run = F.col("_opens")
    within_horizon = (
        at <= F.max(when(starts_run, at)).over(preceding_window) + horizon_micros
    )
    meets_threshold = level >= F.min(when(starts_run, bar)).over(preceding_window)
    next_time = lead(at).over(window)
    next_level = lead(level).over(window)
    return (
        df.withColumn(
            "_opens", (next_time <= at + horizon_micros) & (next_level >= bar)
        )
        .withColumn("_doubtful", starts_run | (within_horizon & meets_threshold))
        .withColumn(
            "_needed", starts_run | (F.col("_doubtful") & lag("_doubtful").over(window))
        )
        .withColumn("_level", when(lag("_needed").over(window), level).otherwise(0))
        .where("_needed")
        .drop("_opens", "_doubtful", "_needed")
    )


def _get_lasting_baselines(
    hot: DataFrame, timelines: OrderedGroups, level: Column, bar: Column
) -> DataFrame:
    """Return each block's lasting baselines, with the ``_lowest`` level since the previous one."""
    block_keys = [*timelines.partition(), "_period"]
    reverse_window = Window.partitionBy(*block_keys).orderBy(
        *(col.desc_nulls_first() for col in timelines.order)
    )
    min_later_level = F.min(level).over(
        reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    suffix_window = reverse_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lasting_row = first(when(F.col("_lasts"), struct(*hot.columns)), ignorenulls=True)
    return (
        hot.withColumn("_lasts", coalesce(min_later_level >= bar, lit(True)))
        .withColumn("_stretch", count_if("_lasts").over(suffix_window))
        .groupBy(*block_keys, "_stretch")
        .agg(lasting_row.alias("row"), F.min(level).alias("_lowest"))
        .select("row.*", "_lowest")
    )


def _build_carry_over_rows(anchored: DataFrame, timelines: OrderedGroups) -> DataFrame:
    """Return each slice's final baseline as an extra first row for the next slice.

    ``_latest`` holds the amount of the slice's last row rather than the baseline's amount, so the
    lagged amount is correct across the slice boundary.
    """
    window = Window.partitionBy(*timelines.keys).orderBy(*timelines.sort_order())
    return (
        anchored.withColumn("_next", lead(SLICE).over(window))
        .where(F.col("_next") != F.col(SLICE))
        .select("anchor.*", F.col("_next").alias(SLICE), "_latest")
    )
