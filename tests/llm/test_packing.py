"""Tests for sequence packing: token coverage, contiguous offsets and packing efficiency."""

from collections import Counter
from itertools import accumulate
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spendwatch.llm import queries
from spendwatch.llm.bpe import encode_texts
from spendwatch.llm.linear_grouping import pack_lengths, round_up_sizes
from spendwatch.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from spendwatch.llm.vocabulary import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted,
    generate_text,
)
from tests.support import group_rows, collect_as_dict, collect_row_counts


def expected_pieces(texts, capacity):
    tokenizer = Vocabulary.load(queries.TRAINING_VOCABULARY).tokenizer()
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()


def count_gapless_sequences(packed_table, capacity):
    sequences = group_rows(packed_table.sort_by("offset").to_pylist(), "sequence_id")
    for pieces in sequences.values():
        *offsets, total = accumulate((piece["length"] for piece in pieces), initial=0)
        assert [piece["offset"] for piece in pieces] == offsets and total <= capacity
    return len(sequences)


def test_every_piece_can_be_read_from_its_sequence(spark):
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(rng, 3000)]
    texts += [generate_text(rng, rng.randrange(25)) for _ in range(300)]
    encoded_df = encode_texts(
        make_docs_df(spark, texts), Vocabulary.load(queries.TRAINING_VOCABULARY)
    )
    pieces_df = split_into_pieces(encoded_df, 1, 64).withColumns(
        {"offset": lit(-1), "lot": lit("theirs")}
    )
    packed_df = pack_pieces(pieces_df, 64, pieces_per_lot=150)
    table = packed_df.toArrow()
    actual = collect_row_counts(
        table, "doc_id", "piece", "start", "length", "token_ids"
    )
    assert sorted(actual.elements()) == list(expected_pieces(texts, 64))
    assert (
        count_gapless_sequences(table, 64)
        <= 1.05 * sum(table["length"].to_pylist()) / 64
    )
    sequences = collect_as_dict(
        assemble_sequences(packed_df), "sequence_id", "token_ids"
    )
    for row in table.to_pylist():
        assert sequences[row["sequence_id"]].startswith(
            row["token_ids"], 4 * row["offset"]
        )


def test_groups_have_equal_cardinality_and_round_up():
    sizes, counts = round_up_sizes(np.arange(10, 22), groups=3)
    assert (sizes.tolist(), counts.tolist()) == ([13, 17, 21], [4, 4, 4])


def test_configuration_packing_uses_fewer_bins_than_best_fit():
    # The classic worst case for best-fit decreasing, which uses 11/9 of the optimal bin count.
    lengths = np.repeat([51, 27, 26, 23], [60, 60, 60, 120])
    assert len(set(pack_lengths(lengths, 100, groups=5, large_share=1))) == 110
    assert len(set(pack_lengths(lengths, 100, groups=5, large_share=0.2))) == 90


@pytest.mark.parametrize("seed", range(20))
def test_bins_do_not_exceed_capacity(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(
        rng.integers(1, 100), rng.integers(100, 258), rng.integers(1, 400)
    )
    assert np.bincount(pack_lengths(lengths, 256, 16, 0.15), lengths).max() <= 256


def test_packs_duplicate_rows_and_null_keys(spark):
    table = queries.packing_plan(
        make_docs_df(spark, ["a"] * 4, [1, 1, None, None])
    ).toArrow()
    assert (len(table), count_gapless_sequences(table, 4096)) == (4, 1)


def test_hot_key_does_not_skew_lot_sizes(spark):
    pieces_df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, 7, id) AS doc_id", "0 AS piece", "1 + id % 50 AS length"
    )
    table = pack_pieces(pieces_df, 64, pieces_per_lot=500).toArrow()
    lot_sizes = Counter(
        sequence_id >> 32 for sequence_id in table["sequence_id"].to_pylist()
    )
    assert lot_sizes.total() == 6000 and max(lot_sizes.values()) < 650
    assert (
        count_gapless_sequences(table, 64)
        <= 1.05 * sum(table["length"].to_pylist()) / 64
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 to 4096 tokens"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 4097 AS length"))


def test_empty_input_returns_no_rows(spark):
    assert queries.packing_plan(make_docs_df(spark, [])).collect() == []


def test_packed_documents_is_within_one_sequence_of_lower_bound(spark, small_dir):
    texts = [
        row["text"] for row in collect_sorted(queries.read_documents(spark, small_dir))
    ]
    table = queries.packed_documents(spark, small_dir).toArrow()
    expected = {(*piece, crc32(ids)) for *piece, ids in expected_pieces(texts, 4096)}
    assert (
        set(
            collect_row_counts(table, "doc_id", "piece", "start", "length", "ids_crc32")
        )
        == expected
    )
    assert (
        count_gapless_sequences(table, 4096)
        < sum(table["length"].to_pylist()) / 4096 + 2
    )
