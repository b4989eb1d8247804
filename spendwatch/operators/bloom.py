"""A split block Bloom filter stored as a DataFrame, so it need not fit on a single machine.

Each row is a block of eight 64-bit words. A key sets one bit in every word of one block, so a
probe is an equi-join on the block index. At 32 keys per block, the filter uses two bytes per key
and has a false positive rate of about 0.1%.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from spendwatch.functions.rules import null_as_false

KEYS_PER_BLOCK = 32
# Includes the overhead of the block indices and the broadcast hash table.
BYTES_PER_KEY = 3
_WORDS = tuple(f"word_{index}" for index in range(8))


@dataclass(frozen=True)
class BloomTable:
    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, df: DataFrame, key: str, capacity: int | None = None) -> BloomTable:
        """Build a filter from a column's non-null values, sized as if all were distinct."""
        block_count = (
            df.count() if capacity is None else capacity
        ) // KEYS_PER_BLOCK + 1
        blocks = (
            df.where(col(key).isNotNull())
            .groupBy(_block_index(key, block_count).alias("block"))
            .agg(*(bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()))
        )
        return cls(blocks, block_count)

    def probe(self, keys: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add ``output_col`` to distinct keys, false only if the key is definitely absent."""
        bits_set = (
            col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks(key).items()
        )
        with_block = keys.withColumn("block", _block_index(key, self.block_count))
        joined = with_block.join(self.blocks, "block", "left")
        return joined.select(
            *keys.columns, null_as_false(reduce(and_, bits_set)).alias(output_col)
        )

    def passing(self, df: DataFrame, key: str) -> DataFrame:
        """Return rows whose key may be present. Broadcasts the filter, so check its size first."""
        broadcast_filter = BloomTable(broadcast(self.blocks), self.block_count)
        return (
            broadcast_filter.probe(df, key, "_passes").where("_passes").drop("_passes")
        )


def _block_index(key: str, block_count: int) -> Column:
    return pmod(xxhash64(key), lit(block_count))


def _bit_masks(key: str) -> dict[str, Column]:
    """Return a single-bit mask per word, each positioned by six bits of a second hash."""
    digest = xxhash64(lit("bits"), key)
    one = lit(1).cast("bigint")
    shifts = (
        shiftright(digest, 6 * n).bitwiseAND(63).cast("int") for n in range(len(_WORDS))
    )
    return {
        word: call_function("shiftleft", one, shift)
        for word, shift in zip(_WORDS, shifts)
    }
