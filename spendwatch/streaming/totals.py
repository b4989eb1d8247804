"""Running aggregates, updated incrementally by each micro-batch."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    make_dt_interval,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from spendwatch.functions import rules
from spendwatch.functions.money import Number, to_money_total
from spendwatch.functions.times import event_day, floor_time
from spendwatch.operators.cleaning import keep_last
from spendwatch.operators.narrowing import prune_to_batch_keys
from spendwatch.sources.scratch import stage
from spendwatch.sources.store import Draft, Snapshot, Store, collect_distinct_days
from spendwatch.streaming.copies import deduplicate_stream, get_latest_versions
from spendwatch.streaming.runner import commit_batches, replay_feed

HOURLY_TOTALS = "hourly_totals"
REJECTION_COUNTS = "rejection_counts"
REJECTION_BURSTS = "rejection_bursts"
VERSIONS = "versions"
EXPOSURE_CHANGES = "exposure_changes"

_WINDOW_STEP_MINUTES = 15


def start_hourly_totals(
    feed: DataFrame,
    store: Store,
    every: str | None = None,
    limit: Number = rules.UNUSUAL_LIMIT,
) -> StreamingQuery:
    """Maintain counts and approved amounts per hour and merchant type, excluding duplicates."""

    def update_totals(batch_df: DataFrame, draft: Draft) -> None:
        keys = ["hour_start", "tipo_comercio"]
        day_col = event_day("hour_start")
        batch_totals_df = batch_df.groupBy(*keys).agg(
            count("*").alias("transactions"),
            count_if(rules.is_rejected()).alias("rejected"),
            count_if(rules.is_unusual(limit)).alias("unusual"),
            rules.approved_total().alias("approved_amount"),
        )
        affected_days = collect_distinct_days(batch_df, day_col)
        existing_totals_df = draft.read(
            HOURLY_TOTALS, affected_days, or_empty=batch_totals_df.schema
        )
        draft.replace_days(
            HOURLY_TOTALS,
            _sum_by_key(existing_totals_df.unionByName(batch_totals_df), keys),
            day_col,
            affected_days,
        )

    deduplicated_df = deduplicate_stream(
        feed, "fecha_hora", "monto_usd", "tipo_comercio", "estado_transaccion"
    )
    hour_start = floor_time(col("fecha_hora"), minutes=60)
    with_hour_df = deduplicated_df.where(isnotnull("fecha_hora")).withColumn(
        "hour_start", hour_start
    )
    return commit_batches(
        with_hour_df.drop("id_transaccion", "fecha_hora"), store, update_totals, every
    )


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed, and return the final totals per hour and merchant type."""
    return replay_feed(spark, data_dir, start_hourly_totals).read(HOURLY_TOTALS)


def start_rejection_bursts(
    feed: DataFrame, store: Store, every: str | None = None, min_rejections: int = 3
) -> StreamingQuery:
    """Alert when a customer has at least ``min_rejections`` distinct rejected IDs in an hour.

    The one-hour windows slide every 15 minutes. Each batch appends its counts and looks up earlier
    counts only for the windows it affects. A day's alerts are rewritten only if one of them is new
    or its count has increased.
    """
    keys = ["id_cliente", "window_start"]
    day_col = event_day("window_start")
    sum_counts = partial(_sum_by_key, keys=keys)

    def update_bursts(batch_df: DataFrame, draft: Draft) -> None:
        batch_counts_df = batch_df.groupBy(*keys).agg(count("*").alias("rejections"))
        existing_counts_df = draft.read(
            REJECTION_COUNTS,
            collect_distinct_days(batch_df, day_col),
            or_empty=batch_counts_df.schema,
        )
        batch_counts_df = draft.append(
            REJECTION_COUNTS, batch_counts_df, day_col, order=keys, fold=sum_counts
        )
        total_counts_df = sum_counts(
            prune_to_batch_keys(existing_counts_df, batch_counts_df, keys).unionByName(
                batch_counts_df
            )
        )
        changed_bursts_df = stage(
            total_counts_df.where(col("rejections") >= min_rejections).join(
                batch_counts_df, keys, "semi"
            )
        )
        affected_days = collect_distinct_days(changed_bursts_df, day_col)
        bursts_df = draft.read(
            REJECTION_BURSTS, affected_days, or_empty=changed_bursts_df.schema
        ).unionByName(changed_bursts_df)
        latest_bursts_df = bursts_df.groupBy(*keys).agg(
            F.max("rejections").alias("rejections")
        )
        draft.replace_days(REJECTION_BURSTS, latest_bursts_df, day_col, affected_days)

    latest_window_start = floor_time(col("fecha_hora"), _WINDOW_STEP_MINUTES)
    window_starts = (
        latest_window_start - make_dt_interval(mins=lit(minutes))
        for minutes in range(0, 60, _WINDOW_STEP_MINUTES)
    )
    rejections_df = feed.where(
        rules.is_rejected()
        & rules.has_customer_and_time()
        & isnotnull("id_transaccion")
    )
    windowed_df = rejections_df.withColumn(
        "window_start", explode(array(*window_starts))
    )
    deduplicated_df = deduplicate_stream(
        windowed_df, "secuencia", keys=[*keys, "id_transaccion"]
    )
    return commit_batches(deduplicated_df.select(*keys), store, update_bursts, every)


def stream_rejection_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed, and return the one-hour windows with three or more rejections."""
    return replay_feed(spark, data_dir, start_rejection_bursts).read(REJECTION_BURSTS)


def start_customer_exposure(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain approved and pending totals per customer; a resent row replaces its prior version.

    Only the few IDs that the stream flags as resent are looked up in the version log.
    Each batch appends its deltas to the totals; ``read_customer_exposure`` sums those deltas.
    """

    def update_exposure(batch_df: DataFrame, draft: Draft) -> None:
        current_df = batch_df.drop("resent")
        resent_df = batch_df.where("resent")
        versions_df = draft.read(VERSIONS, or_empty=current_df.schema)
        prior_versions_df = prune_to_batch_keys(
            versions_df, resent_df, ["id_transaccion"]
        )
        superseded_df = keep_last(
            prior_versions_df.join(resent_df, "id_transaccion", "semi")
        )
        deltas_df = _compute_net_exposure(
            _compute_exposure_deltas(current_df, sign=1).union(
                _compute_exposure_deltas(superseded_df, sign=-1)
            )
        )
        draft.append(
            EXPOSURE_CHANGES,
            deltas_df,
            order=["id_cliente"],
            fold=_compute_net_exposure,
        )
        draft.append(VERSIONS, current_df, order=["id_transaccion"], fold=keep_last)

    with_id_df = feed.where(isnotnull("id_transaccion"))
    latest_versions_df = get_latest_versions(
        with_id_df, "secuencia", "id_cliente", "monto_usd", "estado_transaccion"
    )
    return commit_batches(latest_versions_df, store, update_exposure, every)


def read_customer_exposure(snapshot: Snapshot) -> DataFrame:
    """Return the totals for each customer with an approved or pending transaction."""
    return _compute_net_exposure(snapshot.read(EXPOSURE_CHANGES))


def stream_customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed, and return each customer's final approved and pending totals."""
    return read_customer_exposure(
        replay_feed(spark, data_dir, start_customer_exposure).snapshot()
    )


def _compute_exposure_deltas(rows: DataFrame, sign: int) -> DataFrame:
    """Return each row's contribution to its customer's totals; a ``sign`` of -1 retracts it."""

    def build_delta_columns(status: str, has_status: Column) -> list[Column]:
        return [
            (has_status.cast("bigint") * sign).alias(f"{status}_count"),
            to_money_total(when(has_status, col("monto_usd") * sign)).alias(
                f"{status}_amount"
            ),
        ]

    is_approved = rules.is_approved()
    is_pending = rules.is_pending()
    return rows.where(isnotnull("id_cliente") & (is_approved | is_pending)).select(
        "id_cliente",
        *build_delta_columns("approved", is_approved),
        *build_delta_columns("pending", is_pending),
    )


def _compute_net_exposure(deltas_df: DataFrame) -> DataFrame:
    """Sum the deltas per customer, dropping customers whose totals all net to zero."""
    nonzero_conditions = (
        col(name) != 0 for name in deltas_df.drop("id_cliente").columns
    )
    return _sum_by_key(deltas_df, ["id_cliente"]).where(greatest(*nonzero_conditions))


def _sum_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum the remaining columns, preserving their data types."""
    sum_exprs = (
        F.sum(name).cast(dtype).alias(name) for name, dtype in rows.drop(*keys).dtypes
    )
    return rows.groupBy(*keys).agg(*sum_exprs)
