"""Tests for table maintenance: idempotency, atomicity and independence from batch boundaries."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from spendwatch import cli
from spendwatch.plans import dimensions, history, incremental
from spendwatch.plans.incremental_sql import SPIKE_REPORT_INCREMENTAL
from spendwatch.plans.modelling import store_customers, store_merchants
from spendwatch.schema import CUSTOMERS, FACTS, MERCHANTS, SPIKE_REPORT
from spendwatch.sources.store import Draft
from spendwatch.sources.tables import create_empty_table, read_feed, read_stored_facts
from tests.support import (
    assert_matches_sql,
    make_charge,
    make_feed_df,
    interrupt,
    collect_as_dict,
    collect_row_counts,
    collect_sorted_values,
)

MERGE_FUNCTIONS = [history.append_unseen, history.upsert_latest, history.backfill_late]
JUNE_1 = date(2026, 6, 1)


@pytest.fixture
def stored(spark, store):
    """Return a store with an approved transaction on 1 June and a pending one on 2 June."""
    feed_df = make_feed_df(
        spark, make_charge("settled", 0), make_charge("open", 1440, status="pendiente")
    )
    facts_df = feed_df.drop("secuencia", "fecha_archivo", "tipo_comercio").withColumn(
        "id_comercio", lit(1)
    )
    history.import_facts(facts_df, store)
    return store


@pytest.fixture
def news(spark):
    return make_feed_df(
        spark,
        make_charge("open", 1440, 2000, kind="internacional"),
        make_charge("late", 1441),
    )


@pytest.mark.parametrize("merge", MERGE_FUNCTIONS)
def test_merge_is_atomic_idempotent_and_skips_unaffected_partitions(
    stored, news, merge, monkeypatch
):
    initial_snapshot = stored.snapshot()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Draft, "commit", interrupt)
        merge(news, stored)
    assert collect_row_counts(stored.read(FACTS)) == collect_row_counts(
        initial_snapshot.read(FACTS)
    )

    merge(news, stored)
    rows_after_first_merge = collect_row_counts(stored.read(FACTS))
    merge(news, stored)
    assert collect_row_counts(stored.read(FACTS)) == rows_after_first_merge
    assert collect_sorted_values(stored.read(FACTS), "id_transaccion") == [
        "late",
        "open",
        "settled",
    ]
    unaffected_files = initial_snapshot.read(FACTS, [JUNE_1]).inputFiles()
    assert stored.snapshot().read(FACTS, [JUNE_1]).inputFiles() == unaffected_files


def test_upsert_keeps_backfilled_flag_consistent_with_stored_merchant_type(
    spark, stored
):
    merchants_df = spark.sql(
        "VALUES ('internacional', 1), ('nacional', 2) AS t(tipo_comercio, id_comercio)"
    )
    history.add_unusual_flag(stored, merchants_df, limit=100)
    updates_df = make_feed_df(
        spark,
        make_charge("open", 1440, 200, kind="nacional"),
        make_charge("abroad", 1, 200, kind="internacional"),
        make_charge("at home", 1, 200),
    )
    history.upsert_latest(updates_df, stored, merchants_df)
    flags = collect_as_dict(stored.read(FACTS), "id_transaccion", "es_monto_inusual")
    assert flags == {"settled": False, "open": True, "abroad": True, "at home": False}


def test_dimension_rebuild_overwrites_existing_rows(spark, store):
    for name in ("old", "new"):
        feed_df = make_feed_df(spark, make_charge("T", customer=name, kind=name))
        store_customers(feed_df, store)
        store_merchants(feed_df, store)
    assert list(collect_row_counts(store.read(CUSTOMERS))) == [("new",)]
    assert list(collect_row_counts(store.read(MERCHANTS))) == [("new", 1)]


def test_merge_into_empty_dimensions_is_idempotent(spark, store):
    dimensions.import_customers(create_empty_table(spark, "id_cliente string"), store)
    dimensions.import_merchants(
        create_empty_table(spark, "tipo_comercio string, id_comercio bigint"), store
    )
    feed_df = make_feed_df(
        spark, make_charge("a", kind=None), make_charge("b", customer=None, kind="x")
    )
    assert [dimensions.merge_customers(feed_df, store).count() for _ in range(2)] == [
        1,
        0,
    ]
    assert [dimensions.extend_merchants(feed_df, store).count() for _ in range(2)] == [
        2,
        0,
    ]
    assert collect_as_dict(store.read(MERCHANTS), "tipo_comercio", "id_comercio") == {
        None: 1,
        "x": 2,
    }


def test_incremental_report_is_independent_of_batch_boundaries(spark, small_dir, store):
    feed_df = read_feed(spark, small_dir)
    file_date = col("fecha_archivo")
    incremental.initialize_baselines(read_stored_facts(spark, small_dir), store)
    incremental.report_new_files(feed_df, store, through=JUNE_1)
    incremental.report_new_files(
        feed_df.where(file_date.between(date(2026, 6, 2), date(2026, 6, 20))), store
    )
    incremental.report_new_files(feed_df.where(file_date > date(2026, 6, 10)), store)
    assert incremental.report_new_files(feed_df, store).isEmpty()
    assert_matches_sql(store.read(SPIKE_REPORT), SPIKE_REPORT_INCREMENTAL, small_dir)


def test_cli_reports_each_file_once(spark, small_dir, store, tmp_path):
    for run in ("first", "second"):
        options = ["--output", str(tmp_path / run)]
        assert cli.main(["report-new", small_dir, str(store.root), *options]) == 0
    first_run_df = spark.read.parquet(str(tmp_path / "first"))
    assert_matches_sql(first_run_df, SPIKE_REPORT_INCREMENTAL, small_dir)
    assert spark.read.parquet(str(tmp_path / "second")).isEmpty()
