"""Compute link counts and connected components from match candidates without materializing pairs.

A similarity join assigns each item (*node*) to one or more *cells*, such that any two linked nodes
share a cell. This module splits cells of any size into *tiles* of bounded cost. Each task compares
two tiles, one *block* from each at a time, and returns a link count and a representative per node
rather than the pairs.

Members of a cell with the same *party* are not compared with each other: either another cell
compares them, or the party is ``CLIQUE`` and they are already known to be linked. A cluster of
near-duplicates forms such a clique, so its links are counted in linear time.
"""

from collections.abc import Callable, Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from spendwatch.llm import ragged
from spendwatch.operators.components import connected_components
from spendwatch.operators.joins import join_dimension
from spendwatch.sources.scratch import stage

NO_PARTY, CLIQUE = -1, -2

Pairs = tuple[np.ndarray, np.ndarray]
# Yields each linked row pair once, across two blocks or within one if the second is None.
Compare = Callable[[pa.Table, np.ndarray, np.ndarray | None], Iterator[Pairs]]

MAX_TILE_BLOCKS = 16

# A party filling at least this fraction of a tile gets dedicated tiles, which need not be
# compared with each other.
_DEDICATED_TILE_THRESHOLD = 0.5


def link_nodes(members_df: DataFrame, compare: Compare) -> DataFrame:
    """Return each linked ``node`` with its ``links`` and ``component`` (smallest reachable node).

    ``members_df`` must contain ``cell``, ``party``, ``node``, ``copies`` (the number of records the
    node represents), ``cost`` (as a fraction of a block) and any columns ``compare`` needs.
    ``links`` is the sum of ``copies`` over the node's neighbours.
    """
    tiled_df = join_dimension(
        members_df, stage(_plan_tile_layout(members_df)), ["cell", "party"]
    )
    tile = col("first_tile") + pmod(xxhash64("node"), col("own_tiles"))
    n_skipped = when(col("apart"), col("own_tiles")).otherwise(0)
    index = col("nth")
    tile_links_df = (
        tiled_df.where(col("tiles") > n_skipped)
        .withColumn("nth", explode(sequence(lit(0), col("tiles") - n_skipped - 1)))
        .withColumn(
            "other", when(index < col("first_tile"), index).otherwise(index + n_skipped)
        )
        .select(
            *members_df.columns,
            least(tile, "other").alias("low"),
            greatest(tile, "other").alias("high"),
            (tile <= col("other")).alias("in_low"),
        )
        .groupBy("cell", "low", "high")
        .applyInArrow(
            lambda tiles: _count_links(tiles, compare),
            "node bigint, links bigint, root bigint",
        )
    )
    clique_links_df = tiled_df.where(col("party") == CLIQUE).select(
        "node", col("party_copies") - col("copies"), "party_root"
    )
    by_node = tile_links_df.union(clique_links_df).groupBy("node")
    return _with_components(
        stage(
            by_node.agg(
                F.sum("links").alias("links"), collect_set("root").alias("roots")
            )
        )
    )


def get_blocks_per_tile(spark: SparkSession, n_blocks: float) -> int:
    """Return the number of blocks per tile for a cell of ``n_blocks`` blocks.

    Larger tiles reduce row replication, so tiles grow as long as every core still has work.
    """
    target_tiles = 2 * spark.sparkContext.defaultParallelism**0.5
    return min(int(n_blocks / target_tiles) + 1, MAX_TILE_BLOCKS)


def _plan_tile_layout(members_df: DataFrame) -> DataFrame:
    """Assign each party its cell's shared tiles, or dedicated (``apart``) tiles after those."""
    parties_df = stage(
        members_df.groupBy("cell", "party").agg(
            F.sum("cost").alias("blocks"),
            F.sum("copies").alias("party_copies"),
            F.min("node").alias("party_root"),
        )
    )
    (max_blocks,) = parties_df.agg(F.max("blocks")).first()
    cost = col("blocks") / get_blocks_per_tile(members_df.sparkSession, max_blocks or 0)
    by_cell = Window.partitionBy("cell")
    is_dedicated = (col("party") != NO_PARTY) & (cost >= _DEDICATED_TILE_THRESHOLD)
    n_dedicated = when(is_dedicated, ceil(cost).cast("bigint")).otherwise(0)
    n_shared = ceil(F.sum(when(is_dedicated, 0).otherwise(cost)).over(by_cell)).cast(
        "bigint"
    )
    tile_offset = (
        n_shared + F.sum(n_dedicated).over(by_cell.orderBy("party")) - n_dedicated
    )
    return parties_df.withColumns(
        {
            "apart": is_dedicated,
            "first_tile": when(is_dedicated, tile_offset).otherwise(0),
            "own_tiles": when(is_dedicated, n_dedicated).otherwise(n_shared),
            "tiles": n_shared + F.sum(n_dedicated).over(by_cell),
        }
    )


def _count_links(tiles: pa.Table, compare: Compare) -> pa.Table:
    tiles = tiles.sort_by("node").combine_chunks()
    nodes, copies, party = (
        tiles[name].to_numpy() for name in ("node", "copies", "party")
    )
    links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right in _get_block_pairs(tiles):
        rows = left if right is None else np.concatenate([left, right])
        left_idx, right_idx = np.split(np.arange(len(rows)), [len(left)])
        for a, b in compare(
            tiles.take(rows), left_idx, None if right is None else right_idx
        ):
            a, b = rows[a], rows[b]
            should_count = (party[a] != party[b]) | (party[a] == NO_PARTY)
            a, b = a[should_count], b[should_count]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            _union_roots(roots, a, b)
    return pa.table({"node": nodes, "links": links, "root": nodes[roots]}).filter(
        links > 0
    )


def _get_block_pairs(tiles: pa.Table) -> list[tuple[np.ndarray, np.ndarray | None]]:
    """Return the row indices of each block pair to compare, with None for a self-comparison."""
    cost = tiles["cost"].to_numpy()
    in_low = tiles["in_low"].to_numpy()

    def split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
        total_cost = cost[rows].sum()
        block_ids = (
            (np.cumsum(cost[rows]) - cost[rows])
            * max(round(total_cost), 1)
            // total_cost
        )
        return np.split(rows, np.flatnonzero(ragged.run_start_mask(block_ids)))[1:]

    low_blocks = split_into_blocks(np.flatnonzero(in_low))
    if tiles["low"][0] == tiles["high"][0]:
        return [*((block, None) for block in low_blocks), *combinations(low_blocks, 2)]
    return list(product(low_blocks, split_into_blocks(np.flatnonzero(~in_low))))


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each ``(a, b)`` pair in place, using the lowest row index in each set as its root."""
    while (differ := roots[a] != roots[b]).any():
        a, b = roots[a[differ]], roots[b[differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _with_components(linked_df: DataFrame) -> DataFrame:
    """Merge per-task components into global ones. Only nodes with multiple ``roots`` add edges."""
    min_root = array_min("roots")
    nodes_df = linked_df.select("node", "links", min_root.alias("component"))
    multi_root_df = linked_df.where(size("roots") > 1)
    if multi_root_df.isEmpty():
        return nodes_df
    edges_df = multi_root_df.select(
        explode("roots").alias("node"), min_root.alias("link")
    )
    labels_df = connected_components(
        edges_df.mapInArrow(_contract_to_stars, edges_df.schema)
    )
    min_nodes_df = stage(
        labels_df.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    mapping_df = join_dimension(labels_df, min_nodes_df, ["component"]).select(
        col("node").alias("component"), "smallest"
    )
    return join_dimension(nodes_df, mapping_df, ["component"]).select(
        "node", "links", coalesce("smallest", "component").alias("component")
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each edge batch to star graphs, avoiding most connected-components iterations."""
    for edges in batches:
        nodes, (a, b) = np.unique([edges["node"], edges["link"]], return_inverse=True)
        roots = np.arange(len(nodes))
        _union_roots(roots, a, b)
        yield pa.record_batch({"node": nodes, "link": nodes[roots]})
