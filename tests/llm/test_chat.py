"""Test the chat template, loss mask and lossless round trip on synthetic conversations."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from spendwatch.llm.chat import _with_byte_offsets, format_chats
from spendwatch.llm.queries import chat_digests
from spendwatch.session import overridden
from tests.support import nulls_last, collect_row_counts

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    turns = [
        (1, 2, "assistant", "a<b"),
        (1, 0, "user", "😀?"),
        (1, 1, "assistant", "Yes"),
    ]
    conflicting_columns = {
        name: lit("theirs") for name in ("part", "place", "turns", "formatted")
    }
    (row,) = format_chats(
        spark.createDataFrame(turns, SCHEMA).withColumns(conflicting_columns)
    ).collect()
    assert (
        row.formatted
        == "<turn>user\n😀?</turn>\n<turn>assistant\nYes<more/>a&lt;b</turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "Yes",
        "a&lt;b",
    ]


def make_adversarial_turns():
    rng = Random(0)
    fragments = [
        "<turn>",
        "</turn>\n",
        "<more/>",
        "&lt;",
        "&amp;",
        "&#10;",
        "&",
        "\n",
        "\\",
        "é😀",
        " ",
    ]
    roles = ["user", "assistant", "assistant", None, "", "two\nlines", "<turn>"]
    turns = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(6))),
        )
        for conv_id in [None, *range(12)]
        for turn in range(700 if conv_id == 0 else rng.randint(1, 6))
    ]
    edge_cases = [
        (1, None, "user", "last"),
        (1, 0, "user", "tie"),
        (2, 9, "assistant", None),
    ]
    return turns + edge_cases * 2 + [(3, 9, "assistant", "é<" * 100_000)]


def expected_digests(turns):
    def hash_texts(texts):
        return sha256("".join(texts).encode()).hexdigest()

    normalized_turns = [
        (conv_id, nulls_last(turn), role or "", text or "")
        for conv_id, turn, role, text in turns
    ]
    for conv_id in {row[0] for row in turns}:
        conv_turns = sorted(row[1:] for row in normalized_turns if row[0] == conv_id)
        assistant_text = "".join(
            text for _, role, text in conv_turns if role == "assistant"
        )
        lines = (f"{role}\n{text}\n" for _, role, text in conv_turns)
        yield conv_id, len(conv_turns), hash_texts(lines), len(
            assistant_text
        ), hash_texts(assistant_text)


@pytest.mark.parametrize("part_bytes", [300, 1 << 20])
def test_adversarial_turns_round_trip_exactly(spark, either_plan, part_bytes):
    turns = make_adversarial_turns()
    result_df = chat_digests(
        spark.createDataFrame(turns, SCHEMA), part_bytes=part_bytes
    )
    assert set(collect_row_counts(result_df.drop("formatted_chars"))) == set(
        expected_digests(turns)
    )


def test_splits_large_conversation_into_bounded_parts(spark):
    duplicates_df = spark.createDataFrame([(1, 0, "user", "again")] * 500, SCHEMA)
    parts = [
        row.formatted for row in format_chats(duplicates_df, part_bytes=1000).collect()
    ]
    assert max(map(len, parts)) < 1100
    assert sum(part.count("again") for part in parts) == 500


def test_distributes_duplicate_turns_across_partitions(spark, as_if_huge):
    turns = [
        (1, 0, "user", "first"),
        *[(1, 1, "assistant", "again")] * 900,
        (1, 2, "user", "last"),
    ]
    turns_df = spark.createDataFrame(turns, SCHEMA)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        offsets_table = (
            _with_byte_offsets(turns_df)
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    assert max(collect_row_counts(offsets_table, "task").values()) < 600
    result_df = chat_digests(turns_df, part_bytes=2000).drop("formatted_chars")
    assert set(collect_row_counts(result_df)) == set(expected_digests(turns))


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, small_dir, capsys):
    format_chats(spark.read.parquet(f"{small_dir}/conversations.parquet")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(spark.createDataFrame([], SCHEMA)).collect() == []
