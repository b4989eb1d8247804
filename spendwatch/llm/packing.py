"""Bin-pack tokenized documents into training sequences, splitting only oversized documents."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from spendwatch.llm import ragged
from spendwatch.llm.bpe import ID_BYTES, ID_TYPE
from spendwatch.llm.expressions import let
from spendwatch.llm.linear_grouping import pack_lengths
from spendwatch.operators.skew import HOT_KEY_SAMPLE_THRESHOLD, Sample
from spendwatch.sources.scratch import stage

SEQUENCE_TOKENS = 4096


def split_into_pieces(
    df: DataFrame, end_id: int, capacity: int = SEQUENCE_TOKENS, key: str = "doc_id"
) -> DataFrame:
    """Append ``end_id`` to each document's ``token_ids`` and split them every ``capacity`` tokens.

    Returns one row per piece with only the key, ``piece`` (zero-based), ``start``, ``length`` and
    ``token_ids``. A document with null or empty ids yields one piece containing only ``end_id``.
    """
    end_token = lit(np.array(end_id, ID_TYPE).tobytes())
    tokens = concat(coalesce("token_ids", lit(b"")), end_token)
    n_bytes = capacity * ID_BYTES

    def split_ids(ids: Column) -> Column:
        starts = sequence(lit(1), octet_length(ids), lit(n_bytes))
        return transform(starts, lambda start: substring(ids, start, n_bytes))

    return df.select(
        key, posexplode(let(tokens, split_ids)).alias("piece", "token_ids")
    ).select(
        key,
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        (octet_length("token_ids") / ID_BYTES).cast("bigint").alias("length"),
        "token_ids",
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    key: str = "doc_id",
    *,
    groups: int = 48,
    large_share: float = 0.25,
    pieces_per_lot: int = 100_000,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence, contiguous from 0.

    Pieces are hash-partitioned into buckets of about ``pieces_per_lot``, each packed in one task by
    ``linear_grouping``. Buckets have the same length distribution as the corpus, so partitioning
    costs about one extra sequence per bucket. Tasks receive only lengths, never tokens.

    Ties are broken by the same hash. Null keys and duplicate rows are packed normally, and hot keys
    are spread across all buckets. Other columns are preserved; existing columns with the output
    names are overwritten. Raises ``ValueError`` if a ``length`` is null or not between 1 and
    ``capacity``, which cannot happen for the output of ``split_into_pieces``.
    """
    # Materialize the row ids so they are stable across readers and retries.
    indexed_df = stage(
        pieces_df.drop("sequence_id", "offset").select(
            struct("*").alias("row"), monotonically_increasing_id().alias("number")
        )
    )
    row = col("row")
    # Salt null keys with the row id so they don't all land in one bucket.
    row_hash = xxhash64(row[key], row["piece"], when(row[key].isNull(), col("number")))
    lengths_df = indexed_df.select(
        "number", row["length"].alias("length"), row_hash.alias("hash")
    )
    has_valid_length = col("length").between(1, capacity)
    n_pieces, n_valid = lengths_df.agg(count("*"), count_if(has_valid_length)).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces don't have 1 to {capacity} tokens."
        )

    assign_bins = partial(
        pack_lengths, capacity=capacity, groups=groups, large_share=large_share
    )
    assignments_df = (
        lengths_df.withColumn(
            "lot", _assign_bucket(lengths_df, n_pieces, pieces_per_lot)
        )
        .groupBy("lot")
        .applyInArrow(
            lambda bucket: _pack_bucket(bucket, assign_bins),
            "number bigint, sequence_id bigint, offset bigint",
        )
    )
    return indexed_df.join(assignments_df, "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids`` and piece start ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "token_ids")))
    return packed_df.groupBy("sequence_id").agg(
        aggregate(parts["token_ids"], lit(b""), lambda a, b: concat(a, b)).alias(
            "token_ids"
        ),
        parts["offset"].alias("offsets"),
    )


def _assign_bucket(lengths_df: DataFrame, n_pieces: int, pieces_per_lot: int) -> Column:
    """Bucket each piece by ``hash``, or by row id (``number``) for hot hashes to avoid skew."""
    n_buckets = -(-n_pieces // pieces_per_lot)
    if n_buckets <= 1:
        return lit(0).cast("bigint")
    # A hash counts as hot once its rows fill about half a bucket.
    fraction = min(1.0, 2 * HOT_KEY_SAMPLE_THRESHOLD / pieces_per_lot)
    is_hot = Sample(lengths_df.sample(fraction, seed=0)).hot_keys(["hash"])
    bucket_key = col("hash")
    if is_hot is not None:
        bucket_key = when(is_hot, xxhash64("number")).otherwise(bucket_key)
    return pmod(bucket_key, lit(n_buckets))


def _pack_bucket(bucket: pa.Table, assign_bins) -> pa.Table:
    bucket = bucket.sort_by(
        [(name, "ascending") for name in ("hash", "length", "number")]
    )
    lengths = bucket["length"].to_numpy().astype(np.int64)
    bin_ids = assign_bins(lengths)
    order = np.argsort(bin_ids, kind="stable")
    starts = ragged.lengths_to_bounds(lengths[order])[:-1]
    bin_starts = np.maximum.accumulate(
        np.where(ragged.run_start_mask(bin_ids[order]), starts, 0)
    )
    return pa.table(
        {
            "number": bucket["number"].take(order),
            "sequence_id": bucket["lot"][0].as_py() << 32 | bin_ids[order],
            "offset": starts - bin_starts,
        }
    )
