"""Tests that incremental processing cost scales with batch size rather than table size."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, md5, nullif, xxhash64

from spendwatch.operators.narrowing import prune_to_batch_keys
from spendwatch.operators.skew import Sample
from spendwatch.plans import history, incremental
from spendwatch.schema import FACTS, REVIEWS_SCHEMA, SPIKE_REPORT
from spendwatch.session import overridden
from spendwatch.sources.scratch import stage
from spendwatch.sources.tables import estimated_rows
from spendwatch.streaming import alerts, reviews, sessions, totals
from spendwatch.streaming.runner import read_stream
from tests.support import (
    REVIEWS_ARROW_SCHEMA,
    FeedHarness,
    make_charge,
    make_feed_df,
    timestamp_at_minute,
    rows_moved,
    collect_row_counts,
    table,
)

STORED_ROW_COUNT = 40_000
MINUTES_APART = 3


def stored_charge(number, amount=2000):
    minute = MINUTES_APART * number
    customer_id = f"C{number % 4000}"
    return make_charge(
        f"T{number}", minute, amount, customer=customer_id, kind="internacional"
    )


@pytest.fixture(autouse=True)
def nothing_is_broadcast_unasked(spark):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def facts(spark):
    feed_df = make_feed_df(spark, *map(stored_charge, range(STORED_ROW_COUNT)))
    return stage(feed_df.drop("secuencia", "fecha_archivo", "tipo_comercio"))


@pytest.mark.parametrize("job", ["alerts", "exposure", "sessions", "reviews"])
def test_small_micro_batch_avoids_full_scan_and_rewrite(spark, store, tmp_path, job):
    (tmp_path / "reviews").mkdir()
    review_rows = [
        (n, f"T{n}", timestamp_at_minute(MINUTES_APART * n), True)
        for n in range(STORED_ROW_COUNT)
    ]
    pq.write_table(
        table(review_rows, REVIEWS_ARROW_SCHEMA), tmp_path / "reviews/all.parquet"
    )
    reviews_stream = read_stream(spark, str(tmp_path / "reviews"), REVIEWS_SCHEMA)
    start_query = {
        "alerts": alerts.start_spike_alerts,
        "exposure": totals.start_customer_exposure,
        "sessions": sessions.start_sessions,
        "reviews": lambda feed_stream, store: reviews.start_alert_reviews(
            feed_stream, reviews_stream, store
        ),
    }[job]
    feed = FeedHarness(spark, tmp_path / "feed", store)
    feed.run(start_query, *map(stored_charge, range(STORED_ROW_COUNT)))
    with rows_moved(spark) as metrics:
        feed.run(
            start_query, stored_charge(STORED_ROW_COUNT), stored_charge(7, amount=1)
        )
    assert (
        metrics["read"] < STORED_ROW_COUNT / 3
        and metrics["shuffled"] + metrics["wrote"] < 200
    )


def test_new_rejection_does_not_rewrite_other_counts_for_same_day(
    spark, store, tmp_path
):
    def make_rejection(number, customer):
        return make_charge(
            f"T{number}", 0, 5, customer=f"C{customer}", status="rechazada"
        )

    feed = FeedHarness(spark, tmp_path / "feed", store)
    feed.run(
        totals.start_rejection_bursts,
        *(make_rejection(n, n // 2) for n in range(STORED_ROW_COUNT // 2)),
    )
    with rows_moved(spark) as metrics:
        snapshot = feed.run(
            totals.start_rejection_bursts, make_rejection(STORED_ROW_COUNT, customer=7)
        )
    assert (
        metrics["read"] < STORED_ROW_COUNT / 3
        and metrics["shuffled"] + metrics["wrote"] < 200
    )
    bursts_df = snapshot.read(totals.REJECTION_BURSTS)
    assert collect_row_counts(bursts_df, "id_cliente", "rejections") == {("C7", 3): 4}


def test_new_spike_does_not_rewrite_other_spikes_for_same_day(spark, store, tmp_path):
    def make_purchase(number):
        purchase_index = number % 2
        return make_charge(
            f"T{number}", purchase_index, 10**purchase_index, customer=f"C{number // 2}"
        )

    feed = FeedHarness(spark, tmp_path / "feed", store)
    feed.run(alerts.start_spike_alerts, *map(make_purchase, range(4000)))
    spike_charge = make_charge("spike", 2, 100, customer="C7")
    late_charge = make_charge("late", -1, 1, customer="C8")
    with rows_moved(spark) as metrics:
        snapshot = feed.run(alerts.start_spike_alerts, spike_charge, late_charge)
    assert metrics["shuffled"] + metrics["wrote"] < 200
    assert snapshot.read(SPIKE_REPORT).count() == 2001


def test_point_lookup_avoids_full_scan_after_compaction(spark, store):
    keys_df = spark.range(STORED_ROW_COUNT).select(xxhash64("id").alias("key"))
    with store.draft() as draft:
        draft.append("keys", keys_df, order=["key"])
        draft.commit()
    store.compact("keys")
    (lookup_key,) = keys_df.first()
    with rows_moved(spark) as metrics:
        assert store.read("keys").where(col("key") == lookup_key).count() == 1
    assert metrics["read"] < STORED_ROW_COUNT / 10


def test_merge_avoids_full_scan_of_large_partition_after_rewrite(spark, store, facts):
    single_day_df = facts.withColumns(
        {
            "id_transaccion": md5("id_transaccion"),
            "fecha_hora": lit(str(timestamp_at_minute(0))).cast("timestamp_ntz"),
        }
    )
    history.import_facts(single_day_df, store)
    history.upsert_latest(
        make_feed_df(
            spark, make_charge(single_day_df.first().id_transaccion, amount=1)
        ),
        store,
    )
    store.compact(FACTS)
    with rows_moved(spark) as metrics:
        history.append_unseen(make_feed_df(spark, make_charge("7 is new")), store)
    assert metrics["read"] < STORED_ROW_COUNT / 10
    assert store.read(FACTS).count() == STORED_ROW_COUNT + 1


@pytest.mark.parametrize(
    "merge", [history.append_unseen, history.upsert_latest, history.backfill_late]
)
def test_merge_shuffles_only_rewritten_partition(spark, store, facts, merge):
    history.import_facts(facts, store)
    with rows_moved(spark) as metrics:
        merge(
            make_feed_df(spark, make_charge("new"), stored_charge(7, amount=1)), store
        )
    assert (
        metrics["shuffled"]
        < 50 + (merge is history.upsert_latest) * 1440 / MINUTES_APART
    )


def test_incremental_report_does_not_rescan_history(spark, store, facts):
    incremental.initialize_baselines(facts, store)
    with rows_moved(spark) as metrics:
        new_spikes_df = incremental.report_new_files(
            make_feed_df(spark, stored_charge(STORED_ROW_COUNT, 10_000)), store
        )
    assert (
        metrics["read"] < STORED_ROW_COUNT / 3
        and metrics["shuffled"] + metrics["wrote"] < 200
    )
    assert new_spikes_df.count() == 1


@pytest.mark.parametrize("step", [5000, 25], ids=["few keys", "many keys"])
def test_key_pruning_keeps_all_matches_with_few_false_positives(spark, step):
    key_col = nullif(col("id"), lit(0)).alias("key")
    stored_df = stage(
        spark.range(STORED_ROW_COUNT).select(
            "id", key_col, (col("id") % 7).alias("kind")
        )
    )
    batch_df = stored_df.where(col("id") % step == 0)
    actual = collect_row_counts(
        prune_to_batch_keys(stored_df, batch_df, ["kind", "key"])
    )
    expected = collect_row_counts(batch_df)
    assert actual >= expected and actual.total() < 1.1 * expected.total()


def test_stored_row_count_is_estimated_without_scan(spark, facts):
    with rows_moved(spark) as metrics:
        Sample.of(facts.where("monto_usd > 0"))
        assert estimated_rows(facts) == STORED_ROW_COUNT
    assert metrics["read"] == 0
    assert estimated_rows(facts.limit(3)) == 3
