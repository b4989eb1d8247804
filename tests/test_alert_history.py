"""Tests for the state the spike stream persists between batches and its maintenance cost."""

from pathlib import Path
from random import Random

import pytest

from spendwatch.operators.spikes import find_spikes
from spendwatch.schema import CHARGE_FIELDS, SPIKE_REPORT
from spendwatch.session import overridden
from spendwatch.sources import store as store_module
from spendwatch.streaming.alerts import APPROVALS, DAY_EDGES, start_spike_alerts
from tests.support import (
    FeedHarness,
    make_charge,
    make_feed_df,
    collect_as_dict,
    rows_moved,
    collect_row_counts,
)

MINUTES_PER_DAY = 1440
CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


@pytest.fixture
def feed(spark, tmp_path, store):
    return FeedHarness(spark, tmp_path / "feed", store)


def test_large_batch_is_evaluated_and_stored_in_one_pass(spark, feed):
    batch_size = 2000

    def make_batch(day):
        return (
            make_charge(f"T{day}-{n}", day * MINUTES_PER_DAY, customer=f"C{n}")
            for n in range(batch_size)
        )

    feed.run(start_spike_alerts, *make_batch(0))
    with rows_moved(spark) as metrics:
        feed.run(start_spike_alerts, *make_batch(1))
    # The batch is shuffled by ID, then by customer along with the stored rows.
    # It is written twice: to staging, then to the store.
    assert (
        metrics["shuffled"] < 3.1 * batch_size and metrics["wrote"] < 2.1 * batch_size
    )


def test_stopped_stream_leaves_no_changelog_to_replay(feed):
    feed.run(start_spike_alerts, make_charge("a"))
    root = Path(str(feed.store.root).removeprefix("file:"))
    assert list(root.rglob("*.sst")) and not list(root.rglob("*.changelog"))


def test_late_rows_match_batch_results_after_history_compaction(
    spark, feed, monkeypatch, either_plan
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    choice = Random(0).choice
    minutes = [None, *range(0, 25 * MINUTES_PER_DAY, MINUTES_PER_DAY // 4)]
    charges = [
        make_charge(
            f"T{n}",
            choice(minutes),
            choice([None, 0, 1, 10, 100]),
            customer=choice([None, "C", "D"]),
        )
        for n in range(290)
    ]
    for batch in charges[:200], charges[200:230], charges[230:260], charges[260:]:
        snapshot = feed.run(start_spike_alerts, *batch)
    assert collect_row_counts(snapshot.read(SPIKE_REPORT)) == collect_row_counts(
        find_spikes(make_feed_df(spark, *charges))
    )


def test_resumes_from_store_with_day_edges_table_and_changelog(spark, feed):
    with overridden(spark, {CHANGELOG_SETTING: "true"}):
        feed.run(
            start_spike_alerts,
            make_charge("a", 0, 10),
            make_charge("b", 2 * MINUTES_PER_DAY, 50),
        )
    with feed.store.draft() as draft:
        legacy_approvals_df = draft.replace(
            APPROVALS, draft.read(APPROVALS).select(*CHARGE_FIELDS, "day_no")
        )
        draft.replace(DAY_EDGES, legacy_approvals_df)
        draft.commit()
    next_batch = (
        make_charge("a", 9 * MINUTES_PER_DAY, 9000),
        make_charge("late", MINUTES_PER_DAY, 11),
        make_charge("c", 3 * MINUTES_PER_DAY, 250),
    )
    snapshot = feed.run(start_spike_alerts, *next_batch)
    assert collect_as_dict(
        snapshot.read(SPIKE_REPORT), "id_transaccion", "monto_anterior"
    ) == {"c": 50}
    assert DAY_EDGES not in snapshot.tables
