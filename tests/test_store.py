"""Tests for atomic multi-table commits and scratch storage."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from spendwatch.errors import ConcurrentWriteError
from spendwatch.functions.times import event_day
from spendwatch.session import overridden
from spendwatch.sources import scratch
from spendwatch.sources import store as store_module
from spendwatch.sources.scratch import CHECKPOINT_SETTING, scratch_scope, stage
from tests.support import (
    make_charge,
    list_data_files,
    make_feed_df,
    interrupt,
    collect_row_counts,
    collect_sorted_values,
)

JUNE_1 = date(2026, 6, 1)
JUNE_2 = date(2026, 6, 2)


def test_tables_become_visible_atomically_on_commit(spark, store):
    with store.draft() as draft:
        draft.together(draft.replace, {"a": spark.range(1), "b": spark.range(2)})
        assert draft.read("b").count() == 2
        assert store.snapshot().tables == {}
        draft.commit(reason="test")
    snapshot = store.snapshot()
    assert (set(snapshot.tables), snapshot.notes) == ({"a", "b"}, {"reason": "test"})


def test_failed_draft_is_rolled_back(spark, store):
    store.publish("a", spark.range(1))
    files_before = list_data_files(store)
    failing_df = spark.range(1).select(raise_error("broken").cast("int").alias("id"))
    with pytest.raises(Exception, match="broken"), store.draft() as draft:
        draft.together(draft.replace, {"a": spark.range(5), "b": failing_df})
    assert collect_sorted_values(store.read("a"), "id") == [0]
    assert list_data_files(store) == files_before


def test_conflicting_commit_raises_concurrent_write_error(spark, store):
    with store.draft() as stale_draft:
        stale_draft.replace("a", spark.range(5))
        store.publish("a", spark.range(1))
        with pytest.raises(ConcurrentWriteError):
            stale_draft.commit()
    assert store.read("a").count() == 1


def test_old_versions_stay_readable_and_unused_folders_respect_retention(spark, store):
    first_version_df = store.publish("a", spark.range(1))
    store.publish("b", spark.range(3))
    store.publish("a", spark.range(2))
    assert first_version_df.count() == store.snapshot(1).read("a").count() == 1
    assert store.read("a").count() == 2
    (replaced_folder,) = store.snapshot(1).tables["a"].folders
    assert store.unused_folders() == [f"{store.root}/{replaced_folder}"]
    assert store.unused_folders(keep_versions=2) == []


def test_latest_version_is_correct_after_each_commit(store):
    with store.draft() as draft:
        for version in range(10):
            assert store.latest_version() == version
            draft.commit()


def test_partition_overwrite_preserves_files_in_other_partitions(spark, store):
    feed_df = make_feed_df(
        spark,
        make_charge("first", 0),
        make_charge("second", 1440),
        make_charge("timeless", None),
    )
    store.publish("a", feed_df, event_day())
    unaffected_files = set(store.snapshot().read("a", [JUNE_1, None]).inputFiles())
    with store.draft() as draft:
        draft.replace_days(
            "a", make_feed_df(spark, make_charge("new", 1440)), event_day(), [JUNE_2]
        )
        draft.commit()
    assert collect_sorted_values(store.read("a"), "id_transaccion") == [
        "first",
        "new",
        "timeless",
    ]
    assert len(unaffected_files) == 2 and unaffected_files < set(
        store.read("a").inputFiles()
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, store):
    partition_col = when(col("id") % 1000 == 0, lit(JUNE_1)).otherwise(lit(JUNE_2))
    with overridden(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}):
        store.publish("a", spark.range(0, 100_000, numPartitions=8), partition_col)
    assert len(store.snapshot().read("a", [JUNE_2]).inputFiles()) >= 4


@pytest.mark.parametrize("by_day", [False, True])
def test_compaction_preserves_rows_and_reduces_file_count(spark, store, by_day):
    with store.draft() as draft:
        for txn_id in "abc":
            feed_df = make_feed_df(
                spark, make_charge(txn_id, 0), make_charge(txn_id, None)
            )
            draft.append("a", feed_df, event_day() if by_day else None)
        draft.commit()
    rows_before = collect_row_counts(store.read("a"))
    store.compact("a")
    assert collect_row_counts(store.read("a")) == rows_before
    assert len(store.read("a").inputFiles()) == (2 if by_day else 1)
    if by_day:
        assert store.snapshot().tables["a"].days() == {JUNE_1, None}


def test_reading_missing_table_raises_unless_schema_is_given(store):
    with pytest.raises(LookupError):
        store.read("a")
    assert store.snapshot().read("a", or_empty="id int").dtypes == [("id", "int")]


def test_staging_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {CHECKPOINT_SETTING: str(tmp_path)}), scratch_scope():
            staged_file, *_ = stage(spark.range(3)).inputFiles()
            assert tmp_path in Path(staged_file.removeprefix("file://")).parents
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_staging_without_checkpoint_dir_falls_back_to_warehouse_only_if_shared(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", f"{CHECKPOINT_SETTING}.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", interrupt)
    scratch_dir = scratch.create_scratch_folder(spark, "test")
    assert str(scratch_dir).startswith(spark.conf.get(scratch.WAREHOUSE_SETTING))
    monkeypatch.setattr(scratch, "is_single_process", lambda spark: False)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        stage(spark.range(1))


@pytest.mark.parametrize("by_day", [False, True])
def test_auto_compaction_limits_folder_count_and_skips_large_folder(
    spark, store, monkeypatch, by_day
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 4)
    options = {"day": lit(JUNE_1)} if by_day else {"order": ["id"]}
    with store.draft() as draft:
        draft.append("a", spark.range(20_000), **options)
        (large_folder,) = draft.tables["a"].folders
        for row_id in range(20_000, 20_010):
            draft.append("a", spark.range(row_id, row_id + 1), **options)
            draft.commit()
            assert (
                draft.tables["a"].folders[0] == large_folder
                and len(draft.tables["a"].folders) <= 4
            )
    assert collect_sorted_values(store.read("a"), "id") == list(range(20_010))
