"""Throttle events to at most one per key in any cooldown period.

Each emitted event determines the next, so a hot key cannot be partitioned by time range. It is
partitioned by *phase* (time modulo the cooldown) instead: a 24-hour cooldown gives time-of-day
bands. The sequence of emitted events stays in a band from one period to the next until the band
has no event late enough; such a run is called a *visit*. A visit can start only at the band's
first event of a period. Each band therefore computes the end of every candidate visit
independently, a sequential scan over those few candidates selects the actual visits, and each
band then resolves the events within its visits.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lead, lit, pmod, struct

from spendwatch.functions.times import ONE_MICROSECOND, to_epoch_micros
from spendwatch.operators.anchors import with_anchor
from spendwatch.operators.ordered import OrderedGroups
from spendwatch.operators.scans import group_sum, previous, row_number
from spendwatch.operators.skew import Sample
from spendwatch.sources.scratch import stage


def throttle(
    events: DataFrame, key: str, time_col: str, id_col: str, cooldown: timedelta
) -> DataFrame:
    """Return the emitted events, each with the number of events it suppressed in ``held_back``.

    Emits each key's first event, then each event at least ``cooldown`` after the last emitted one.
    Timestamp ties are broken by ``id_col``. Keys and timestamps must not be null.
    """
    period = cooldown // ONE_MICROSECOND
    if period <= 0:
        raise ValueError("The wait must be positive")
    event_time = col("_at")
    staged = stage(events.withColumn("_at", to_epoch_micros(col(time_col))))
    sample = Sample.of(staged)
    ranked = OrderedGroups(sample, [key], [event_time, id_col]).annotate(
        staged,
        {
            "_rank": row_number(),
            "_size": group_sum(lit(1)),
            "_before": previous(event_time),
        },
    )
    bands = OrderedGroups(sample, [key], [pmod(event_time, lit(period))])
    candidates = bands.sliced(ranked.where(~event_time.eqNullSafe(col("_before"))))
    if bands.is_split:
        candidates = stage(candidates)
        hot_candidates = _filter_to_visited_bands(
            candidates.where(bands.is_hot), bands, period
        )
        candidates = candidates.where(~bands.is_hot).unionByName(hot_candidates)

    anchored = with_anchor(
        candidates,
        bands.partition(),
        [event_time],
        at=event_time,
        until=event_time + period - 1,
    )
    window = Window.partitionBy(key).orderBy(event_time)
    next_emitted_rank = coalesce(lead("_rank").over(window), col("_size") + 1)
    return anchored.where("is_anchor").select(
        *events.columns, (next_emitted_rank - col("_rank") - 1).alias("held_back")
    )


def _filter_to_visited_bands(
    hot: DataFrame, bands: OrderedGroups, period: int
) -> DataFrame:
    """Return the events that fall within a visit (a run of emitted events) in their band."""

    # Nested so that it is pickled by value and executors don't need this package installed.
    def find_candidate_visits(band):
        import numpy as np

        band = band.sort_by("_at")
        times = band["_at"].to_numpy()
        period_ids = times // period
        successors = np.minimum(np.searchsorted(times, times + period), len(times) - 1)
        stays_in_band = (times[successors] >= times + period) & (
            period_ids[successors] == period_ids + 1
        )
        exit_indices = np.where(stays_in_band, successors, np.arange(len(times)))
        while not np.array_equal(
            next_indices := exit_indices[exit_indices], exit_indices
        ):
            exit_indices = next_indices
        entry_indices = np.unique(period_ids, return_index=True)[1]
        return band.take(entry_indices).append_column(
            "_exit", [times[exit_indices[entry_indices]]]
        )

    event_time = col("_at")
    band_keys = bands.partition()
    band_times = hot.select(*band_keys, "_at")
    schema = band_times.withColumn("_exit", event_time).schema
    candidates = band_times.groupBy(*band_keys).applyInArrow(
        find_candidate_visits, schema
    )
    anchored = with_anchor(
        candidates,
        bands.keys,
        [event_time],
        at=event_time,
        until=col("_exit") + period - 1,
    )
    visits = anchored.where("is_anchor").select(
        struct(*band_keys, "_at", "_exit").alias("visit")
    )
    same_band = [col(name) == col("visit")[name] for name in band_keys]
    within_visit = event_time.between(col("visit._at"), col("visit._exit"))
    return hot.join(visits, [*same_band, within_visit], "semi")
