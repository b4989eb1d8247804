"""Route late-arriving rows to a side table instead of dropping them with a watermark."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, unix_date
from pyspark.sql.streaming import StreamingQuery

from spendwatch.functions.rules import null_as_false
from spendwatch.functions.times import interval
from spendwatch.sources.store import Draft, Store
from spendwatch.streaming.runner import commit_batches, replay_feed

PROGRESS = "progress"
ON_TIME = "on_time"
LATE = "late"


def start_late_rows(
    feed: DataFrame,
    store: Store,
    every: str | None = None,
    allowed_lateness: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Start a query that routes each row to the late or on-time table.

    A row is late if it is more than ``allowed_lateness`` behind the maximum event time in earlier
    days' files. Files must arrive in date order. Progress is tracked per day rather than per
    batch, so the result does not depend on micro-batch boundaries.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        event_times_df = batch_df.select(
            "fecha_archivo", col("fecha_hora").alias("latest")
        )
        combined_df = draft.read(PROGRESS, or_empty=event_times_df.schema).unionByName(
            event_times_df
        )
        daily_max_df = combined_df.groupBy("fecha_archivo").agg(
            F.max("latest").alias("latest")
        )
        progress_df = draft.replace(PROGRESS, daily_max_df)

        # One row per calendar day keeps both the unpartitioned window and the broadcast small.
        prior_days_window = Window.orderBy("fecha_archivo").rowsBetween(
            Window.unboundedPreceding, -1
        )
        cutoff = F.max("latest").over(prior_days_window) - interval(allowed_lateness)
        cutoffs_df = progress_df.select("fecha_archivo", cutoff.alias("cutoff"))
        joined_df = batch_df.join(broadcast(cutoffs_df), "fecha_archivo")
        is_late = null_as_false(col("fecha_hora") < col("cutoff"))
        late_df = joined_df.where(is_late).select(*batch_df.columns, "cutoff")
        on_time_df = joined_df.where(~is_late).select(*batch_df.columns)
        draft.together(draft.append, {LATE: late_df, ON_TIME: on_time_df})

    return commit_batches(feed, store, process_batch, every, stateful=False)


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed by day and return the rows that arrived more than a day late."""
    store = replay_feed(
        spark, data_dir, start_late_rows, order=unix_date("fecha_archivo")
    )
    return store.read(LATE).select(
        "secuencia", "fecha_archivo", "id_transaccion", "fecha_hora", "cutoff"
    )
