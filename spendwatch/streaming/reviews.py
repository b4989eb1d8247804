"""Join unusual transactions with analyst reviews, regardless of arrival order.

Spark's stream-stream outer join requires watermarks, which would drop late rows. Instead, both
sides are stored in tables, and each batch appends the matches in which at least one side is new.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from spendwatch.functions.money import Number
from spendwatch.functions.rules import UNUSUAL_LIMIT, is_unusual
from spendwatch.functions.times import interval
from spendwatch.operators.joins import distinct_keys, lookup
from spendwatch.operators.narrowing import prune_to_batch_keys
from spendwatch.schema import CHARGE_FIELDS, REVIEWS_SCHEMA
from spendwatch.sources.replay import Replay
from spendwatch.sources.scratch import scratch_scope
from spendwatch.sources.store import Draft, Snapshot, Store
from spendwatch.sources.tables import read_feed, read_reviews
from spendwatch.streaming.copies import deduplicate_stream
from spendwatch.streaming.runner import commit_batches, read_stream, replay

ALERTS = "alerts"
REVIEWS = "reviews"
MATCHES = "matches"


def start_alert_reviews(
    feed: DataFrame,
    reviews: DataFrame,
    store: Store,
    every: str | None = None,
    review_window: timedelta = timedelta(days=7),
    limit: Number = UNUSUAL_LIMIT,
) -> StreamingQuery:
    """Maintain a table of alerts and match each to the reviews in the next ``review_window``."""
    alert_time = col("fecha_hora")
    in_review_window = col("fecha_revision").between(
        alert_time, alert_time + interval(review_window)
    )
    with_id_df = feed.where(isnotnull("id_transaccion"))
    deduplicated_df = deduplicate_stream(with_id_df, *CHARGE_FIELDS, "tipo_comercio")
    alerts_df = deduplicated_df.where(is_unusual(limit) & alert_time.isNotNull()).drop(
        "tipo_comercio"
    )
    valid_reviews_df = reviews.dropna(subset=["id_transaccion", "fecha_revision"])

    def join_batch(batch_df: DataFrame, draft: Draft) -> None:
        join_keys = ["id_transaccion"]
        is_alert = alert_time.isNotNull()
        existing_reviews_df = draft.read(REVIEWS, or_empty=reviews.schema)
        new_reviews_df = draft.append(
            REVIEWS, batch_df.where(~is_alert)[reviews.columns], order=join_keys
        )
        new_alerts_df = draft.append(
            ALERTS, batch_df.where(is_alert)[alerts_df.columns], order=join_keys
        )
        candidate_alerts_df = prune_to_batch_keys(
            draft.read(ALERTS), new_reviews_df, join_keys
        )
        new_review_matches_df = lookup(
            new_reviews_df, candidate_alerts_df, join_keys, "inner"
        )
        early_review_matches_df = lookup(
            prune_to_batch_keys(existing_reviews_df, new_alerts_df, join_keys),
            new_alerts_df,
            join_keys,
            "inner",
        )
        draft.append(
            MATCHES,
            new_review_matches_df.unionByName(early_review_matches_df).where(
                in_review_window
            ),
        )

    return commit_batches(
        alerts_df.unionByName(valid_reviews_df, allowMissingColumns=True),
        store,
        join_batch,
        every,
    )


def read_alerts_with_reviews(snapshot: Snapshot) -> DataFrame:
    """Return the current matches, plus a row with null review columns for each unmatched alert."""
    matches_df = snapshot.read(MATCHES)
    matched_ids_df = distinct_keys(matches_df, "id_transaccion")
    unmatched_df = snapshot.read(ALERTS).join(matched_ids_df, "id_transaccion", "anti")
    return matches_df.unionByName(unmatched_df, allowMissingColumns=True).select(
        "id_transaccion",
        "id_revision",
        "id_cliente",
        "fecha_hora",
        "monto_usd",
        "fecha_revision",
        "es_fraude",
    )


def stream_alert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and the reviews, and return each alert with its reviews within a week."""
    store = Store.temporary(spark)
    with scratch_scope():
        feed_replay = Replay(read_feed(spark, data_dir), "secuencia")
        review_replay = Replay(read_reviews(spark, data_dir), "id_revision")
        feed_stream = read_stream(spark, feed_replay.folder, batch_bytes=None)
        review_stream = read_stream(
            spark, review_replay.folder, REVIEWS_SCHEMA, batch_bytes=None
        )
        replay(
            lambda: start_alert_reviews(feed_stream, review_stream, store),
            feed_replay,
            review_replay,
        )
    return read_alerts_with_reviews(store.snapshot())
