"""Tests for sketches, review sampling and clipped limits against exact expected values."""

import math
import statistics
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import coalesce, col, when

from spendwatch.plans import limits, sketches, triage
from spendwatch.sources.tables import read_feed
from tests.support import make_charge, make_feed_df, collect_as_dict, collect_row_counts


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def test_daily_sketches_merge_and_ignore_duplicates(spark, store):
    sketches.update_daily_sketches(
        make_feed_df(spark, make_charge("a"), make_charge("b", customer=None, day=8)),
        store,
    )
    sketches.update_daily_sketches(
        make_feed_df(spark, make_charge("a"), make_charge("c", customer="")), store
    )
    estimates_df = sketches.estimate_active_customers(store).drop("fecha_archivo")
    assert set(collect_row_counts(estimates_df)) == {(2, 2, 2), (0, 0, 2)}


def test_detects_heavy_hitter_in_one_million_rows(spark):
    row_id = col("id")
    customer_expr = when(row_id % 490 == 0, "heavy").when(row_id % 1010 == 1, "light")
    feed_df = spark.range(1_000_000).select(
        coalesce(customer_expr, row_id.cast("string")).alias("id_cliente")
    )
    heavy_hitters = collect_as_dict(
        sketches.find_heavy_hitter_customers(feed_df), "id_cliente", "estimated_rows"
    )
    assert heavy_hitters == {"heavy": pytest.approx(2041, abs=400)}


def test_feed_with_only_null_customers_has_no_heavy_hitters(spark):
    assert (
        sketches.find_heavy_hitter_customers(
            make_feed_df(spark, make_charge("a", customer=None))
        ).collect()
        == []
    )


def test_review_sample_is_uniform_across_feed_positions(spark):
    feed_df = make_feed_df(spark, *(make_charge(f"T{i}") for i in range(20_000)))
    sample = collect_row_counts(
        triage.draw_review_sample(feed_df, one_in=10), "secuencia"
    )
    quartile_counts = Counter((sequence - 1) // 5000 for (sequence,) in sample)
    assert quartile_counts.total() == 2000
    assert all(430 < count < 570 for count in quartile_counts.values())


def test_clipping_retains_equal_and_boundary_amounts_and_respects_pass_limit(spark):
    amounts_by_kind = {
        "equal": ["0.07"] * 30,
        "on the bound": [7] * 9 + [13],
        "close": ["9999999.98", "9999999.99"] * 10,
        "layered": [10] * 40 + [20, 10**4, 10**15],
    }
    charges = (
        make_charge(f"{kind}{i}", amount=amount, kind=kind)
        for kind, amounts in amounts_by_kind.items()
        for i, amount in enumerate(amounts)
    )
    limits_df = limits.derive_clipped_limits(make_feed_df(spark, *charges), passes=2)
    remaining = collect_as_dict(limits_df, "tipo_comercio", "remaining")
    assert remaining == {"equal": 30, "on the bound": 10, "close": 20, "layered": 41}
    assert collect_as_dict(limits_df, "tipo_comercio", "amount_limit")["equal"] == 0.07
