"""Maintain the spike report incrementally, correcting it for late-arriving transactions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lag,
    lead,
    lit,
    struct,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from spendwatch.functions.money import Number
from spendwatch.functions.rules import SPIKE_MULTIPLE, is_approved, is_spike
from spendwatch.functions.times import event_day
from spendwatch.operators.joins import join_on
from spendwatch.operators.narrowing import prune_to_batch_keys
from spendwatch.operators.ordered import nulls_last
from spendwatch.operators.scans import following, previous
from spendwatch.operators.skew import Sample
from spendwatch.operators.spikes import CARD_SCHEMA
from spendwatch.schema import CHARGE_FIELDS, SPIKE_REPORT
from spendwatch.sources.scratch import stage
from spendwatch.sources.store import Draft, Store, collect_distinct_days
from spendwatch.streaming.copies import deduplicate_stream
from spendwatch.streaming.runner import commit_batches, replay_feed

# Rows evaluated by each micro-batch. ``is_new`` is true only in the batch where a row arrived.
# ``is_edge`` flags a row that may be its customer's first or last of the day.
APPROVALS = "approvals"
# Legacy table, present only in stores whose approvals do not have those flags yet.
DAY_EDGES = "day_edges"

# Sentinel that sorts rows with a null timestamp after all other days.
_NULL_DAY_NUMBER = 2**31 - 1
_BY_ID = ("id_transaccion",)
_CUSTOMER_DAY = ("id_cliente", "day_no")


def start_spike_alerts(
    feed: DataFrame,
    store: Store,
    every: str | None = None,
    multiple: Number = SPIKE_MULTIPLE,
) -> StreamingQuery:
    """Start a query that maintains the spike report. Late rows can add or correct alerts.

    Only new rows and their immediate successors get a new predecessor, so only those are
    evaluated and their spikes appended. Finding a new row's neighbours requires reading only the
    customer's approvals on that day and their first and last on other days. A single pass over the
    timelines evaluates the rows and flags those day boundaries, and its output is the history for
    later batches.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        if DAY_EDGES in draft.tables:
            _migrate_day_edges(draft)
        evaluated_df = _evaluate_approvals(
            batch_df, _read_adjacent_approvals(batch_df, draft)
        )
        evaluated_df = draft.append(
            APPROVALS, evaluated_df, order=_CUSTOMER_DAY, fold=_compact_approvals
        )

        spikes_df = evaluated_df.where(is_spike(multiple)).select(
            *CARD_SCHEMA.report_columns()
        )
        if SPIKE_REPORT in draft.tables:
            _retract_alerts(
                stage(evaluated_df.where(~col("is_new")).select(*_BY_ID, "fecha_hora")),
                draft,
            )
        draft.append(SPIKE_REPORT, spikes_df, event_day(), order=_BY_ID)

    deduped_df = deduplicate_stream(feed, *CHARGE_FIELDS, "estado_transaccion")
    day_no = coalesce(unix_date(event_day()), lit(_NULL_DAY_NUMBER))
    approvals_df = deduped_df.where(is_approved()).select(
        *CHARGE_FIELDS, day_no.alias("day_no")
    )
    return commit_batches(approvals_df, store, process_batch, every)


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the final spike alerts."""
    return replay_feed(spark, data_dir, start_spike_alerts).read(SPIKE_REPORT)


def _read_adjacent_approvals(batch_df: DataFrame, draft: Draft) -> DataFrame:
    """Read distinct stored approvals that include each new row's predecessor and successor."""
    if APPROVALS not in draft.tables:
        return batch_df.limit(0)
    stored_df = draft.read(APPROVALS).where("is_new")
    is_edge = col("is_edge")
    adjacent_df = prune_to_batch_keys(stored_df, batch_df, _CUSTOMER_DAY)
    if adjacent_df is not stored_df:
        adjacent_df = adjacent_df.where(~is_edge).union(
            prune_to_batch_keys(stored_df.where(is_edge), batch_df, ["id_cliente"])
        )
    return adjacent_df.select(*batch_df.columns)


def _evaluate_approvals(batch_df: DataFrame, adjacent_df: DataFrame) -> DataFrame:
    """Return the new rows and their immediate stored successors in the ``APPROVALS`` schema."""
    timeline_df = CARD_SCHEMA.timelines(
        Sample.of(batch_df.union(adjacent_df))
    ).annotate(
        batch_df.withColumn("is_new", lit(True)).union(
            adjacent_df.withColumn("is_new", lit(False))
        ),
        {
            "before": previous(struct("monto_usd", "is_new", "day_no")),
            "next_day": following("day_no"),
        },
    )
    day = col("day_no")
    within_day = day.eqNullSafe(col("before.day_no")) & day.eqNullSafe(col("next_day"))
    return timeline_df.where(col("is_new") | col("before.is_new")).select(
        *batch_df.columns,
        col("before.monto_usd").alias("monto_anterior"),
        "is_new",
        (~within_day).alias("is_edge"),
    )


def _retract_alerts(stale_df: DataFrame, draft: Draft) -> None:
    """Delete stale alerts from the report, rewriting only the day partitions that contain them."""
    days = collect_distinct_days(stale_df, event_day())
    ids_df = stale_df.select(*_BY_ID)
    if not days:
        return
    alerts_df = prune_to_batch_keys(draft.read(SPIKE_REPORT, days), ids_df, _BY_ID)
    affected_days = collect_distinct_days(
        join_on(alerts_df, ids_df, _BY_ID, "semi", null_safe=True), event_day()
    )
    if affected_days:
        retained_df = join_on(
            draft.read(SPIKE_REPORT, affected_days),
            ids_df,
            _BY_ID,
            "anti",
            null_safe=True,
        )
        draft.replace_days(SPIKE_REPORT, retained_df, event_day(), affected_days)


def _compact_approvals(approvals: DataFrame) -> DataFrame:
    """Deduplicate approvals and clear ``is_edge`` on rows that are no longer a day boundary."""
    deduped_df = approvals.where("is_new")
    was_edge = col("is_edge")
    # Each batch flags at most two rows per customer and day, so the window partitions stay small.
    day_window = Window.partitionBy(*_CUSTOMER_DAY).orderBy(
        nulls_last("fecha_hora", "id_transaccion")
    )
    is_edge = isnull(lag("day_no").over(day_window)) | isnull(
        lead("day_no").over(day_window)
    )
    return deduped_df.where(~was_edge).union(
        deduped_df.where(was_edge).withColumn("is_edge", is_edge)
    )


def _migrate_day_edges(draft: Draft) -> None:
    """Migrate a store from the legacy ``DAY_EDGES`` table to flags on ``APPROVALS``."""
    legacy_df = draft.read(APPROVALS)
    draft.replace(
        APPROVALS,
        _evaluate_approvals(legacy_df, legacy_df.limit(0)),
        order=_CUSTOMER_DAY,
    )
    draft.drop(DAY_EDGES)
