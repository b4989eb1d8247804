"""Tests for streaming job output after each micro-batch and for failure recovery."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spendwatch import cli
from spendwatch.schema import REVIEWS_SCHEMA, SPIKE_REPORT
from spendwatch.streaming import alerts, lateness, reviews, sessions, totals
from spendwatch.streaming.runner import read_stream
from tests.support import (
    REVIEWS_ARROW_SCHEMA,
    FeedHarness,
    make_charge,
    collect_as_dict,
    timestamp_at_minute,
    collect_row_counts,
    table,
    collect_sorted_values,
)


@pytest.fixture
def feed(spark, tmp_path, store):
    return FeedHarness(spark, tmp_path / "feed", store)


def test_query_fails_when_store_is_ahead_of_checkpoint(feed):
    with feed.store.draft() as draft:
        draft.commit(batch=5)
    with pytest.raises(StreamingQueryException, match="is at batch 5"):
        feed.run(lateness.start_late_rows, make_charge("a"))


def test_running_query_updates_table_after_each_batch(feed):
    query = totals.start_hourly_totals(
        feed.stream, feed.store, every="100 milliseconds"
    )
    try:
        totals_per_batch = []
        for batch in [make_charge("a", 0), make_charge("a", 70)], [
            make_charge("a", 0),
            make_charge("b", 59),
            make_charge("c", -1),
        ]:
            feed.land(*batch)
            query.processAllAvailable()
            totals_per_batch.append(
                collect_as_dict(
                    feed.store.read(totals.HOURLY_TOTALS), "hour_start", "transactions"
                )
            )
    finally:
        query.stop()
    assert totals_per_batch == [
        {timestamp_at_minute(0): 1},
        {timestamp_at_minute(0): 2, timestamp_at_minute(-60): 1},
    ]


def test_late_rows_retract_update_and_insert_alerts(feed):
    def run_alerts_batch(*charges):
        report_df = feed.run(alerts.start_spike_alerts, *charges).read(SPIKE_REPORT)
        return collect_as_dict(report_df, "id_transaccion", "monto_anterior")

    minutes_per_day = 1440
    initial_batch = [
        make_charge("a", 0, 10),
        make_charge("b", 2 * minutes_per_day, 50),
        make_charge("c", 4 * minutes_per_day, 250),
        make_charge("d", None, 20),
    ]
    assert run_alerts_batch(*initial_batch) == {"b": 10, "c": 50}
    late_batch = [
        make_charge("x", minutes_per_day, 11),
        make_charge("y", 3 * minutes_per_day, 25),
        make_charge("z", 5 * minutes_per_day, 4),
    ]
    assert run_alerts_batch(*late_batch) == {"c": 25, "d": 4}


def test_late_row_merges_sessions_of_any_length(feed):
    def run_sessions_batch(*charges):
        sessions_df = sessions.read_customer_sessions(
            feed.run(sessions.start_sessions, *charges)
        )
        return set(
            collect_row_counts(
                sessions_df, "session_start", "session_end", "transactions"
            )
        )

    five_day_charges = [
        make_charge(f"T{minute}", minute) for minute in range(0, 7201, 30)
    ]
    assert run_sessions_batch(*five_day_charges, make_charge("apart", 7260)) == {
        (timestamp_at_minute(0), timestamp_at_minute(7200), 241),
        (timestamp_at_minute(7260), timestamp_at_minute(7260), 1),
    }
    assert run_sessions_batch(make_charge("bridge", 7230)) == {
        (timestamp_at_minute(0), timestamp_at_minute(7260), 243)
    }


def test_updated_transaction_is_retracted_from_previous_customer(feed):
    start_query = totals.start_customer_exposure
    first_snapshot = feed.run(
        start_query,
        make_charge("a", 0, 10, status="pendiente"),
        make_charge("b", 0, 5, customer="D"),
    )
    assert set(collect_row_counts(totals.read_customer_exposure(first_snapshot))) == {
        ("C", 0, 0, 1, 10),
        ("D", 1, 5, 0, 0),
    }
    second_snapshot = feed.run(
        start_query, make_charge("a", 0, 99), make_charge("a", 0, 12, customer="D")
    )
    assert set(collect_row_counts(totals.read_customer_exposure(second_snapshot))) == {
        ("D", 2, 17, 0, 0)
    }


def test_rejection_bursts_count_each_id_once_per_window(feed):
    def run_bursts_batch(*events):
        rejections = (
            make_charge(txn_id, minute, status="rechazada") for txn_id, minute in events
        )
        bursts_df = feed.run(totals.start_rejection_bursts, *rejections).read(
            totals.REJECTION_BURSTS
        )
        return collect_as_dict(bursts_df, "window_start", "rejections")

    assert run_bursts_batch(("a", 0), ("a", 1), ("b", 44)) == {}
    assert run_bursts_batch(("b", 44), ("c", 45), ("d", 60)) == {
        timestamp_at_minute(0): 3,
        timestamp_at_minute(15): 3,
        timestamp_at_minute(30): 3,
    }


def test_watermark_depends_on_earlier_files_not_batch_boundaries(feed):
    command = ["stream", "late-rows", str(feed.folder), str(feed.store.root)]
    feed.land(make_charge("front", 5000))
    assert cli.main(command) == 0
    feed.land(
        make_charge("same file", 0),
        make_charge("on the cutoff", 3560, day=2),
        make_charge("late", 3559, day=2),
        make_charge("timeless", None, day=2),
    )
    assert cli.main(command) == 0
    late_row_cutoffs = collect_as_dict(
        feed.store.read(lateness.LATE), "id_transaccion", "cutoff"
    )
    assert late_row_cutoffs == {"late": timestamp_at_minute(3560)}
    on_time_ids = collect_sorted_values(
        feed.store.read(lateness.ON_TIME), "id_transaccion"
    )
    assert on_time_ids == ["front", "on the cutoff", "same file", "timeless"]


def test_alerts_join_reviews_regardless_of_arrival_order(spark, feed, tmp_path):
    reviews_dir = tmp_path / "reviews"
    reviews_dir.mkdir()
    reviews_stream = read_stream(spark, str(reviews_dir), REVIEWS_SCHEMA)

    def run_reviews_batch(txn_ids, new_reviews):
        pq.write_table(
            table(new_reviews, REVIEWS_ARROW_SCHEMA), reviews_dir / f"{txn_ids}.parquet"
        )
        charges = (
            make_charge(txn_id, 0, 2000, kind="internacional") for txn_id in txn_ids
        )
        snapshot = feed.run(
            lambda feed_stream, store: reviews.start_alert_reviews(
                feed_stream, reviews_stream, store
            ),
            *charges,
        )
        return collect_row_counts(
            reviews.read_alerts_with_reviews(snapshot), "id_transaccion", "id_revision"
        )

    minutes_per_week = 7 * 1440
    assert run_reviews_batch("ac", [(1, "b", timestamp_at_minute(0), None)]) == Counter(
        [("a", None), ("c", None)]
    )
    later_reviews = [
        (2, "a", timestamp_at_minute(minutes_per_week), True),
        (3, "c", timestamp_at_minute(minutes_per_week + 1), True),
        (4, "b", timestamp_at_minute(1), False),
    ]
    assert run_reviews_batch("b", later_reviews) == Counter(
        [("a", 2), ("b", 1), ("b", 4), ("c", None)]
    )
