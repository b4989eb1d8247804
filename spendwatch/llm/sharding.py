"""Assign rows to shards of equal row counts, using consistent hashing with bounded loads.

Each shard owns many virtual nodes on a hash ring, and a key maps to the first node clockwise whose
shard has capacity (Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing with bounded loads",
2018). This guarantees balance, while most keys keep their shard when rows or shards are added.

The ring has a fixed number of points, and keys on the same point are allocated together. Allocation
therefore needs only a row count per point, or per *lane* (salt bucket) where a hot point is salted.
Rows are assigned using only DataFrame functions.
"""

import json
from bisect import bisect_left
from collections import deque
from hashlib import blake2b
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from spendwatch.sources.paths import escape_glob
from spendwatch.sources.scratch import stage

# Lower bound on the target lane size, which is otherwise four times the mean rows per point.
MIN_LANE_ROWS = 4096

_LaneCounts = dict[tuple[int, int], int]


class _SlotAllocation(NamedTuple):
    """Maps a lane's rows with ranks in ``[first, end)`` to consecutive slots in a shard."""

    point: int
    lane: int
    first: int
    end: int
    shard: int
    first_slot: int


def assign_shards(
    df: DataFrame,
    shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 128,
    ring_points: int = 1 << 14,
) -> DataFrame:
    """Add ``shard`` (row counts differ by at most one) and ``slot`` (contiguous from 0 per shard).

    The key column is scanned once for counts, and rows are shuffled once, by ring point. At most
    ``2 * ring_points + shards`` rows are collected and broadcast; keep ``ring_points`` well above
    the number of shards and of tasks. Sharding is by key only: identical texts are not co-located.

    Null is treated as a regular key. Rows with duplicate keys are ordered by content hash, and each
    gets its own slot. If a row has thousands of exact duplicates, hot points are salted by input
    position instead. Other columns are preserved; existing ``shard`` and ``slot`` are replaced.
    """
    if min(shards, virtual_nodes, ring_points) < 1:
        raise ValueError(
            "There must be at least one shard, virtual node and ring point."
        )
    base_df = df.drop("shard", "slot")
    row_hash = xxhash64(
        *(_to_hashable(col("row")[name], dtype) for name, dtype in base_df.dtypes)
    )
    point = pmod(xxhash64(key), lit(ring_points))
    with_points = base_df.select(struct("*").alias("row"), point.alias("point"))
    with_lanes, counts = _assign_lanes(with_points, row_hash, ring_points)

    allocations = _allocate_slots(
        counts, _build_hash_ring(shards, virtual_nodes, ring_points), shards
    )
    allocations_df = (
        df.sparkSession.range(0, 1, numPartitions=1)
        .select(
            explode(_array_literal(allocations, "array<array<bigint>>")).alias("fields")
        )
        .select(
            [
                col("fields")[i].alias(name)
                for i, name in enumerate(_SlotAllocation._fields)
            ]
        )
    )
    lane_window = Window.partitionBy("point", "lane").orderBy(col("row")[key], row_hash)
    return (
        with_lanes.withColumn("rank", row_number().over(lane_window) - 1)
        .join(broadcast(allocations_df), ["point", "lane"])
        .where((col("first") <= col("rank")) & (col("rank") < col("end")))
        .select(
            "row.*",
            col("shard").cast("int"),
            (col("first_slot") + col("rank") - col("first")).alias("slot"),
        )
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 16_384
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory as Parquet, and return a file index.

    Each partition ``shard=S/file_no=N`` holds one file, sorted by slot from ``N * rows_per_file``.
    Readers can therefore locate any slot without a search, and many tasks can process a shard of
    any size. The index is read back from the output and lists each file's ``shard``, ``file_no``,
    ``path``, ``bytes``, ``first_slot`` and ``rows``. Empty input produces no files. An existing
    ``file_no`` column is replaced, and an existing directory is an error.
    """
    if rows_per_file < 1:
        raise ValueError("A file must hold at least one row.")
    partition_cols = ["shard", "file_no"]
    with_file_no = sharded_df.withColumn("file_no", floor(col("slot") / rows_per_file))
    sorted_df = with_file_no.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(
        path, partitionBy=partition_cols
    )

    reader = sharded_df.sparkSession.read.schema(
        "slot bigint, shard int, file_no bigint"
    )
    meta = col("_metadata")
    return (
        reader.parquet(escape_glob(path))
        .groupBy(
            *partition_cols,
            meta["file_path"].alias("path"),
            meta["file_size"].alias("bytes"),
        )
        .agg(F.min("slot").alias("first_slot"), count("*").alias("rows"))
    )


def _to_hashable(value: Column, kind: str) -> Column:
    """Prepare a value for hashing by adding a null flag and casting maps and variants to strings.

    Spark can't hash maps or variants, and skips nulls, so (1, null) would collide with (null, 1).
    """
    needs_cast = "map<" in kind or "variant" in kind
    return struct(value.isNull(), value.cast("string") if needs_cast else value)


def _assign_lanes(
    df: DataFrame, content: Column, n_points: int
) -> tuple[DataFrame, _LaneCounts]:
    """Add a ``lane`` column that salts hot points, and count the rows per point and lane."""
    sizes = dict(df.groupBy("point").count().collect())
    rows_per_lane = max(4 * sum(sizes.values()) // n_points, MIN_LANE_ROWS)
    lanes_per_point = [
        sizes.get(point, 0) // rows_per_lane + 1 for point in range(n_points)
    ]
    if max(lanes_per_point) == 1:
        return df.withColumn("lane", lit(0)), {
            (point, 0): n for point, n in sizes.items()
        }
    n_lanes = _array_literal(lanes_per_point, "array<bigint>")[col("point")]
    with_lanes = df.withColumn("lane", pmod(content, n_lanes))
    counts = _count_rows_per_lane(with_lanes)
    if max(counts.values()) <= 2 * rows_per_lane:
        return with_lanes, counts
    # Exact duplicates differ only by generated id. Stage the result so it is stable across retries.
    row_id = monotonically_increasing_id()
    with_lanes = stage(df.withColumn("lane", pmod(xxhash64(row_id), n_lanes)))
    return with_lanes, _count_rows_per_lane(with_lanes)


def _count_rows_per_lane(df: DataFrame) -> _LaneCounts:
    counts = df.groupBy("point", "lane").count().collect()
    return {(point, lane): n for point, lane, n in counts}


def _array_literal(values: list, kind: str) -> Column:
    """Build one literal from a long list. ``F.lit`` would make a JVM call for each element."""
    return from_json(lit(json.dumps(values)), kind)


def _build_hash_ring(
    shards: int, virtual_nodes: int, n_points: int
) -> list[tuple[float, int]]:
    """Return each virtual node's (position, shard) in ring order. Adding shards moves no nodes."""

    def hash_node(shard: int, node: int) -> float:
        digest = blake2b(f"{shard}/{node}".encode(), digest_size=6).digest()
        return int.from_bytes(digest) / (1 << 48) * n_points

    nodes = ((shard, node) for shard in range(shards) for node in range(virtual_nodes))
    return sorted((hash_node(shard, node), shard) for shard, node in nodes)


def _allocate_slots(
    counts: _LaneCounts, ring: list[tuple[float, int]], shards: int
) -> list[_SlotAllocation]:
    """Allocate slots in rounds: every lane probes its first node before any probes its second."""
    base_capacity, remainder = divmod(sum(counts.values()), shards)
    loads = [0] * shards
    allocations = []
    queue = deque((lane, 0, bisect_left(ring, lane[:1])) for lane in sorted(counts))
    while queue:
        lane, offset, node = queue.popleft()
        _, shard = ring[node % len(ring)]
        n_rows = min(
            counts[lane] - offset, base_capacity + (shard < remainder) - loads[shard]
        )
        if n_rows:
            allocations.append(
                _SlotAllocation(*lane, offset, offset + n_rows, shard, loads[shard])
            )
            loads[shard] += n_rows
        if offset + n_rows < counts[lane]:
            queue.append((lane, offset + n_rows, node + 1))
    return allocations
