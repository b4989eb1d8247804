"""Tests comparing skew-safe operators with plain Python, with and without group splitting."""

from collections import Counter
from datetime import timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from spendwatch.operators import baselines, scans
from spendwatch.operators.components import connected_components
from spendwatch.operators.cooldown import throttle
from spendwatch.operators.joins import (
    MAX_BROADCAST_BYTES_SETTING,
    fits_broadcast,
    join_on,
    lookup,
)
from spendwatch.operators.ordered import SLICE, OrderedGroups
from spendwatch.operators.skew import Sample
from spendwatch.operators.sliding import TimeRange
from spendwatch.plans.patterns import (
    find_masked_spikes,
    masked_spikes,
    unmatched_refunds,
)
from spendwatch.schema import CHARGE_FIELDS, FEED_SCHEMA
from spendwatch.session import overridden
from spendwatch.sources.tables import read_feed
from tests.support import (
    make_charge,
    make_feed_df,
    make_feed_table,
    group_rows,
    collect_as_dict,
    nulls_last,
    collect_row_counts,
)

DAY = timedelta(days=1)
SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


def timelines(rows):
    for customer_rows in group_rows(rows, "id_cliente").values():
        yield sorted(
            customer_rows,
            key=lambda row: nulls_last(row["fecha_hora"], row["id_transaccion"]),
        )


def test_hot_key_is_split_evenly_when_all_timestamps_tie(spark):
    df = spark.range(900_000).select(
        "id",
        when(col("id") % 3 > 0, col("id") % 1000).alias("key"),
        lit(0).alias("time"),
    )
    groups = OrderedGroups(Sample.of(df), ["key"], ["time", "id"])
    slice_counts = groups.sliced(df).groupBy("key", SLICE).count().collect()
    assert max(row["count"] for row in slice_counts) < 100_000
    assert {row[SLICE] for row in slice_counts if row.key is not None} == {0}


def test_row_numbers_are_independent_of_sample(spark, as_if_huge):
    df = spark.range(300)
    unrelated_sample = Sample.of(spark.range(-1000, 1000, 7))
    numbered_df = OrderedGroups(unrelated_sample, [], ["id"]).annotate(
        df, {"place": scans.row_number()}
    )
    assert collect_as_dict(numbered_df, "id", "place") == {n: n + 1 for n in range(300)}


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_matches_standard_join(spark, as_if_huge, how, null_safe):
    keys = [None] * 100 + ["hot"] * 100 + ["absent"] * 100 + [str(n) for n in range(50)]
    skewed_df = spark.createDataFrame(pa.table({"key": keys}))
    lookup_df = spark.createDataFrame(
        pa.table({"key": [None, "hot", "1", "other"], "value": range(4)})
    )
    assert Sample.of(skewed_df).hot_keys(["key"]) is not None
    joined_df = lookup(skewed_df, lookup_df, ["key"], how, null_safe=null_safe)
    assert collect_row_counts(joined_df) == collect_row_counts(
        join_on(skewed_df, lookup_df, ["key"], how, null_safe)
    )


def test_broadcast_size_check_accounts_for_string_length(spark):
    with overridden(spark, {MAX_BROADCAST_BYTES_SETTING: "1000"}):
        assert fits_broadcast(spark.range(3).withColumn("text", lit("x")))
        assert not fits_broadcast(spark.range(3).withColumn("text", lit("x" * 500)))


@pytest.mark.parametrize(("start", "end"), [(-10, 0), (1, 30), (-5, 5), (0, 0)])
def test_sliding_totals_match_python_reference(spark, either_plan, start, end):
    rng = Random(start)
    feed_table = make_feed_table(
        make_charge(
            f"T{n}",
            rng.randrange(90),
            rng.choice([None, -1, 7]),
            customer=rng.choice("AAAAB"),
        )
        for n in range(300)
    )
    rows = feed_table.to_pylist()
    time_range = TimeRange(timedelta(minutes=start), timedelta(minutes=end))
    expected = Counter()
    for row in rows:
        window_amounts = [
            other["monto_usd"] or 0
            for other in rows
            if other["id_cliente"] == row["id_cliente"]
            and time_range.start
            <= other["fecha_hora"] - row["fecha_hora"]
            <= time_range.end
        ]
        expected[row["secuencia"], len(window_amounts), sum(window_amounts)] += 1
    feed_df = spark.createDataFrame(feed_table, FEED_SCHEMA)
    totals_df = time_range.totals(feed_df, Sample.of(feed_df))
    assert (
        collect_row_counts(totals_df, "secuencia", "range_count", "range_amount")
        == expected
    )


@pytest.mark.parametrize(
    "minutes",
    [
        range(0, 20_000, 10),
        range(0, 900_000, 60),
        [0, 1439, 1440, 2879, 2880, 9000],
        [5],
    ],
    ids=["dense", "sparse", "boundaries", "one_instant"],
)
def test_throttle_matches_python_reference(spark, either_plan, minutes):
    rng = Random(0)
    feed_table = make_feed_table(
        make_charge(f"T{n}", rng.choice(minutes), customer=rng.choice("AAAAAAB"))
        for n in range(900)
    )
    expected = {}
    for timeline in timelines(feed_table.to_pylist()):
        last_emitted = None
        for row in timeline:
            if (
                last_emitted is None
                or row["fecha_hora"] >= last_emitted["fecha_hora"] + DAY
            ):
                last_emitted = row
            expected[last_emitted["id_transaccion"]] = (
                expected.get(last_emitted["id_transaccion"], -1) + 1
            )
    with overridden(spark, SMALL_ARROW_BATCHES):
        throttled_df = throttle(
            spark.createDataFrame(feed_table, FEED_SCHEMA),
            "id_cliente",
            "fecha_hora",
            "id_transaccion",
            DAY,
        )
        assert collect_as_dict(throttled_df, "id_transaccion", "held_back") == expected


def compute_expected_masked_spikes(rows):
    eligible_rows = [
        row
        for row in rows
        if row["estado_transaccion"] == "aprobada"
        and None not in (row["id_cliente"], row["fecha_hora"])
        and (row["monto_usd"] or 0) > 0
    ]
    expected = Counter()
    for timeline in timelines(eligible_rows):
        baseline = timeline[0]
        for previous_row, row in zip(timeline, timeline[1:]):
            is_baseline_recent = row["fecha_hora"] - baseline["fecha_hora"] <= DAY
            if is_baseline_recent and row["monto_usd"] >= 5 * baseline["monto_usd"]:
                is_masked = row["monto_usd"] < 5 * previous_row["monto_usd"]
                charge_values = (row[field] for field in CHARGE_FIELDS)
                expected[
                    *charge_values,
                    baseline["id_transaccion"],
                    baseline["monto_usd"],
                    is_masked,
                ] += 1
            else:
                baseline = row
    return expected


@pytest.mark.parametrize(
    "weights", [(1, 2, 10, 100, 400), (1, 0, 0, 0, 300), (1, 1, 1, 1, 1)]
)
def test_baseline_propagates_across_slices(spark, as_if_huge, weights):
    rng = Random(0)
    amounts = rng.choices([1, 5, 25, 125, 625], weights, k=1200)
    feed_table = make_feed_table(
        make_charge(f"T{n}", 10 * rng.randrange(500), amount)
        for n, amount in enumerate(amounts)
    )
    with overridden(spark, SMALL_ARROW_BATCHES):
        actual = collect_row_counts(
            find_masked_spikes(spark.createDataFrame(feed_table, FEED_SCHEMA))
        )
    assert actual == compute_expected_masked_spikes(feed_table.to_pylist())


def test_masked_spikes_require_multiple_above_one(spark):
    with pytest.raises(ValueError, match="above 1"):
        find_masked_spikes(make_feed_df(spark, make_charge("T")), multiple=1)


def test_sequential_scan_receives_only_segments_with_spikes(spark, monkeypatch):
    original_with_anchor = baselines.with_anchor
    scanned_ids = []

    def spy_with_anchor(df, *args, **kwargs):
        scanned_ids.extend(row.id_transaccion for row in df.collect())
        return original_with_anchor(df, *args, **kwargs)

    monkeypatch.setattr(baselines, "with_anchor", spy_with_anchor)
    normal_charges = [
        make_charge(f"calm {minute}", minute, 10 + minute % 3, customer="D")
        for minute in range(20)
    ]
    amounts = [12, 10, 50, 60, 11, 12, 13]
    feed_df = make_feed_df(
        spark,
        *normal_charges,
        *(
            make_charge(f"T{minute}", minute, amount)
            for minute, amount in enumerate(amounts)
        ),
    )
    masked_flags = collect_as_dict(
        find_masked_spikes(feed_df), "id_transaccion", "masked"
    )
    assert masked_flags == {"T2": False, "T3": True}
    assert sorted(scanned_ids) == ["T1", "T2", "T3"]


def test_connected_components_handles_chain_star_clique_and_isolated_node(
    spark, as_if_huge
):
    links = [(n, n + 1) for n in range(150)] + [(1000, 1001 + n) for n in range(150)]
    links += [range(2000, 2200), (2001, 2000), (3000, 3000)]
    rows = [
        {"node": node, "link": link_id}
        for link_id, nodes in enumerate(links)
        for node in nodes
    ]
    links_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    rows_by_component = group_rows(
        connected_components(links_df).toArrow().to_pylist(), "component"
    )
    actual = sorted(
        sorted(row["node"] for row in rows) for rows in rows_by_component.values()
    )
    assert actual == [
        list(range(151)),
        list(range(1000, 1151)),
        list(range(2000, 2200)),
    ]
