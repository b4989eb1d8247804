"""Sessionize customer transactions, allowing late rows to extend or merge sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from spendwatch.functions.money import total
from spendwatch.functions.rules import approved_total, has_customer_and_time
from spendwatch.functions.times import event_day, floor_time, interval
from spendwatch.operators.narrowing import prune_to_batch_keys
from spendwatch.sources.store import Draft, Snapshot, Store
from spendwatch.streaming.copies import deduplicate_stream
from spendwatch.streaming.runner import commit_batches, replay_feed

SESSION_CHANGES = "session_changes"

_DAY = timedelta(days=1)
_NULL_DAY_NUMBER = 2**31 - 1
_SORT_COLUMNS = ("day_no", "id_cliente")


def start_sessions(
    feed: DataFrame, store: Store, every: str | None = None, gap_minutes: int = 30
) -> StreamingQuery:
    """Maintain each customer's sessions, which end after more than ``gap_minutes`` of inactivity.

    Each batch appends new sessions with a ``sign`` of 1 and retracts the ones they replace with
    -1; ``read_customer_sessions`` nets these changes. Sessions are keyed by start day, except that
    the few longer than a day use a sentinel day. A row can therefore only affect its customer's
    sessions with the sentinel day or a start day from two days before the row to one day after.
    """
    gap = timedelta(minutes=gap_minutes)
    if not timedelta(0) < gap <= _DAY:
        raise ValueError("The gap must be positive and at most a day")
    is_short_session = col("session_end") - col("session_start") <= interval(_DAY)
    day_number = when(
        is_short_session, unix_date(event_day("session_start"))
    ).otherwise(_NULL_DAY_NUMBER)
    candidate_days = array(
        lit(_NULL_DAY_NUMBER),
        *(unix_date(event_day()) + offset for offset in range(-2, 2))
    )

    def to_changelog(sessions_df: DataFrame, sign: int) -> DataFrame:
        return sessions_df.withColumns({"day_no": day_number, "sign": lit(sign)})

    def update_sessions(batch_df: DataFrame, draft: Draft) -> None:
        partial_sessions_df = _build_partial_sessions(batch_df, gap_minutes)
        changelog_df = draft.read(
            SESSION_CHANGES, or_empty=to_changelog(partial_sessions_df, 1).schema
        )
        lookup_keys_df = batch_df.select(
            explode(candidate_days).alias("day_no"), "id_cliente"
        )
        existing_df = _compute_net_changes(
            prune_to_batch_keys(changelog_df, lookup_keys_df, _SORT_COLUMNS)
        ).select(partial_sessions_df.columns)
        deltas_df = _compute_net_changes(
            to_changelog(
                _merge_sessions(existing_df.union(partial_sessions_df), gap), 1
            ).union(to_changelog(existing_df, -1))
        )
        draft.append(
            SESSION_CHANGES, deltas_df, order=_SORT_COLUMNS, fold=_compute_net_changes
        )

    deduplicated_df = deduplicate_stream(
        feed, "id_cliente", "fecha_hora", "monto_usd", "estado_transaccion"
    )
    return commit_batches(
        deduplicated_df.where(has_customer_and_time()).drop("id_transaccion"),
        store,
        update_sessions,
        every,
    )


def read_customer_sessions(snapshot: Snapshot) -> DataFrame:
    """Return the current sessions, including open ones."""
    return _compute_net_changes(snapshot.read(SESSION_CHANGES)).drop("day_no", "sign")


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed, and return the final sessions, including open ones."""
    return read_customer_sessions(
        replay_feed(spark, data_dir, start_sessions).snapshot()
    )


def _compute_net_changes(changelog_df: DataFrame) -> DataFrame:
    grouped_changes = changelog_df.groupBy(*changelog_df.drop("sign").columns)
    return grouped_changes.agg(F.sum("sign").cast("int").alias("sign")).where(
        col("sign") != 0
    )


def _build_partial_sessions(df: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate each customer's rows into time buckets of ``gap_minutes``.

    Rows in one bucket always share a session, so the number of partial sessions per customer is
    bounded by the time range rather than the row count.
    """
    return (
        df.groupBy(
            "id_cliente", floor_time(col("fecha_hora"), gap_minutes).alias("slot")
        )
        .agg(
            F.min("fecha_hora").alias("session_start"),
            F.max("fecha_hora").alias("session_end"),
            count("*").alias("transactions"),
            approved_total().alias("approved_amount"),
        )
        .drop("slot")
    )


def _merge_sessions(partial_sessions_df: DataFrame, gap: timedelta) -> DataFrame:
    customer_window = Window.partitionBy("id_cliente").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions_df.withColumn(
            "opens", col("session_start") - max_previous_end > interval(gap)
        )
        .withColumn("session", count_if("opens").over(customer_window))
        .groupBy("id_cliente", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("transactions").alias("transactions"),
            total("approved_amount").alias("approved_amount"),
        )
        .drop("session")
    )
