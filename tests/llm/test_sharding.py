"""Tests for sharding: exact balance, contiguous slots and limited key reassignment."""

import re
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from spendwatch.llm import queries, sharding
from spendwatch.llm.sharding import assign_shards, write_shards
from spendwatch.session import overridden
from tests.llm.support import EDGE_CASE_TEXTS, make_docs_df, collect_sorted
from tests.support import group_rows, collect_as_dict, collect_row_counts


def assert_balanced(table, num_shards):
    rows_by_shard = group_rows(table.sort_by("slot").to_pylist(), "shard")
    slots = [
        [row["slot"] for row in rows_by_shard.pop(shard, [])]
        for shard in range(num_shards)
    ]
    assert not rows_by_shard and all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots
    )
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


@pytest.mark.parametrize(
    ("rows", "points"), [(0, 64), (3, 64), (5003, 1), (5003, 1 << 14)]
)
def test_shard_sizes_differ_by_at_most_one(spark, rows, points):
    table = assign_shards(spark.range(rows), 7, "id", ring_points=points).toArrow()
    assert sorted(table["id"].to_pylist()) == list(range(rows))
    assert_balanced(table, 7)


def test_adding_shards_or_rows_reassigns_few_keys(spark):
    def get_assignments(num_rows, num_shards):
        return collect_as_dict(
            assign_shards(spark.range(num_rows), num_shards, "id"), "id", "shard"
        )

    before = get_assignments(20_000, 40)
    for after in get_assignments(20_000, 41), get_assignments(20_500, 40):
        assert sum(after[key] != shard for key, shard in before.items()) < 0.08 * len(
            before
        )


def test_edge_case_assignments_are_independent_of_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, "long" * 100_000] * 4
    docs_df = make_docs_df(
        spark, texts, [None, 1, 1, 2] * 9, point=texts, row=texts, slot=texts
    )
    docs_df = docs_df.withColumn("tags", create_map(lit(1), lit(2)))
    first, second = (
        assign_shards(docs_df.repartition(n), 5).drop("tags").toArrow() for n in (1, 4)
    )
    assert_balanced(first, 5)
    assert collect_row_counts(first) == collect_row_counts(second)
    assert collect_row_counts(first, "text", "point", "row") == collect_row_counts(
        docs_df, "text", "point", "row"
    )


@pytest.mark.parametrize(
    "columns",
    [
        ["map(1, id) AS tags"],
        ["parse_json(string(id)) AS extra"],
        [f"if(id = {n}, 1, null) AS flag_{n}" for n in range(6)],
    ],
    ids=["map", "variant", "nulls"],
)
def test_duplicate_key_assignments_are_independent_of_row_order(spark, columns):
    def get_assignments(*range_args):
        df = spark.range(*range_args, numPartitions=1).selectExpr(
            "7 AS doc_id", *columns
        )
        return collect_row_counts(
            assign_shards(df, 2, ring_points=8).select(to_json(struct("*")))
        )

    assert get_assignments(0, 6, 1) == get_assignments(5, -1, -1)


@pytest.mark.parametrize(
    "columns", [["id", "source"], ["source"]], ids=["distinct", "copies"]
)
def test_hot_key_is_distributed_across_tasks(spark, monkeypatch, columns):
    monkeypatch.setattr(sharding, "MIN_LANE_ROWS", 20)
    skewed_df = spark.range(3000).withColumn(
        "source", when(col("id") % 10 == 0, col("id"))
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded_df = assign_shards(skewed_df.select(columns), 7, "source")
        table = sharded_df.withColumn("task", spark_partition_id()).toArrow()
    assert_balanced(table, 7)
    assert len(table) == 3000 and max(collect_row_counts(table, "task").values()) < 1400


def test_shards_are_written_as_bounded_files_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(spark.range(75), 3, "id", ring_points=64)
    path = f"{tmp_path}/train"
    manifest = write_shards(sharded_df, path, rows_per_file=10).toArrow()
    slot_ranges = [(0, 10), (10, 10), (20, 5)]
    expected = {
        (shard, *slot_range): 1 for shard in range(3) for slot_range in slot_ranges
    }
    assert collect_row_counts(manifest, "shard", "first_slot", "rows") == expected
    for file_path, first_slot, num_rows in collect_row_counts(
        manifest, "path", "first_slot", "rows"
    ):
        slots = pq.ParquetFile(file_path.removeprefix("file:")).read()["slot"]
        assert slots.to_pylist() == list(range(first_slot, first_slot + num_rows))
    assert collect_row_counts(
        spark.read.parquet(path), *sharded_df.columns
    ) == collect_row_counts(sharded_df)
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df, path)
    assert write_shards(sharded_df.limit(0), f"{tmp_path}/none").collect() == []


def test_document_shards_computes_sizes_without_python_udfs(spark, small_dir, capsys):
    result_df = queries.document_shards(spark, small_dir)
    result_df.explain()
    assert not re.search("Python|Arrow|ExistingRDD", capsys.readouterr().out)
    assert_balanced(result_df.toArrow(), 40)
    texts = [
        row["text"].encode()
        for row in collect_sorted(queries.read_documents(spark, small_dir))
    ]
    actual = [(row["size"], row["text_crc32"]) for row in collect_sorted(result_df)]
    assert actual == [(len(text) + 16, crc32(text)) for text in texts]
