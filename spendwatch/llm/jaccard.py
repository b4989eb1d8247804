"""Exact Jaccard similarity self-join on word shingles, and near-duplicate removal.

1. Identical texts are deduplicated into one node, and ``shingles`` finds each node's shared tokens.
2. Prefix filtering: linked nodes must share one of their rarest tokens (Chaudhuri, Ganti and
   Kaushik, 2006). Each prefix token is assigned to a cell, which co-locates the candidate pairs.
3. Within a cell, ``signature_tree`` finds the pairs, and ``links`` counts and connects them.

No step caps its output, and the only approximation is the 64-bit shingle hash.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from spendwatch.llm.expressions import text_or_empty
from spendwatch.llm.links import CLIQUE, NO_PARTY, Pairs, link_nodes
from spendwatch.llm.shingles import find_shared_shingles
from spendwatch.llm.signature_tree import build_bitmaps, find_similar_pairs
from spendwatch.operators.joins import join_dimension, lookup
from spendwatch.operators.skew import Sample
from spendwatch.sources.scratch import stage
from spendwatch.sources.tables import is_parquet_scan

# Tokens per unit of block capacity. Every node uses at least one unit.
_TOKENS_PER_WEIGHT_UNIT = 512


def jaccard_join(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = 5,
    percent: int = 75,
    block_places: int = 512,
    range_bytes: int = 16 << 20,
) -> DataFrame:
    """Return the integer key, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Each document is treated as a set of shingles, with A-Z lowercased. A text shorter than
    ``shingle_words`` forms one shingle. Two documents are linked if their intersection is at least
    ``percent`` of their union. ``n_links`` counts a row's direct neighbours, and ``component_id``
    is the smallest key in its connected component, including its own. ``block_places`` and
    ``range_bytes`` control task size and do not affect the result.

    Null texts and texts without words have no links. Duplicate rows count as ordinary copies.
    Different texts that share a key may be connected through it. Rows with a null key can't be
    identified and are dropped. Other columns are ignored.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "The percentage must be from 1 to 100, and a shingle needs a word."
        )
    keyed = docs.select(
        col(key).cast("bigint").alias("key"), text_or_empty(text).alias("text")
    )
    texts = (
        (keyed if is_parquet_scan(keyed) else stage(keyed))
        .where(col("key").isNotNull())
        .withColumn("fingerprint", substring(unhex(sha2("text", 256)), 1, 16))
    )
    fingerprints = stage(
        texts.select("key", "fingerprint", octet_length("text").alias("bytes"))
    )
    n_texts, n_bytes = fingerprints.agg(count("*"), F.sum("bytes")).first()
    shared_shingles = find_shared_shingles(
        texts, shingle_words, n_texts, n_bytes or 0, range_bytes
    )
    copy_counts = fingerprints.groupBy("fingerprint").agg(
        F.min("key").alias("node"), count("*").alias("copies")
    )
    is_candidate = 100 * size("tokens").cast("bigint") >= percent * col("size")
    pruned = shared_shingles.withColumn("tokens", when(is_candidate, col("tokens")))
    nodes = stage(
        pruned.dropDuplicates(["fingerprint"]).join(copy_counts, "fingerprint")
    )

    weight = greatest(size("tokens") / _TOKENS_PER_WEIGHT_UNIT, lit(1))
    candidates = nodes.where(col("tokens").isNotNull()).select(
        "node",
        "copies",
        "size",
        "tokens",
        least(weight / block_places, lit(1)).alias("cost"),
    )
    members = _build_cell_members(stage(_with_cells(candidates, percent)), percent)
    linked = link_nodes(members, partial(_compare_blocks, percent=percent))

    node_results = stage(nodes.drop("tokens").join(linked, "node", "left"))
    zero = lit(0)
    return lookup(fingerprints, node_results, ["fingerprint"]).select(
        col("key").alias(key),
        coalesce("size", zero).alias("n_shingles"),
        coalesce("component", "node", "key").alias("component_id"),
        (coalesce(col("copies") - 1, zero) + coalesce("links", zero)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Keep the document with the smallest key in each ``jaccard_join`` component.

    If several rows share that key, keep one whose text sorts first. All null-key rows are kept.
    """
    grouped = jaccard_join(docs, key, text, **options).groupBy(col(key).alias("key"))
    key_stats = grouped.agg(
        F.min("component_id").alias("first"), count("*").alias("rows")
    )
    duplicates = stage(key_stats.where((col("first") < col("key")) | (col("rows") > 1)))
    wrapped = docs.select(
        struct("*").alias("row"), col(key).cast("bigint").alias("key")
    )
    joined = join_dimension(wrapped, duplicates, ["key"])
    deduped = joined.where(col("first").isNull()).select("row")
    is_canonical_dup = col("first") == col("key")
    if not duplicates.where(is_canonical_dup).isEmpty():
        first_row = min_by("row", struct(col("row")[text], col("row").cast("string")))
        deduped = deduped.union(
            joined.where(is_canonical_dup).groupBy("key").agg(first_row).drop("key")
        )
    return deduped.select("row.*")


def _with_cells(candidates: DataFrame, percent: int) -> DataFrame:
    """Add the ``cells`` of each node's prefix (rarest) tokens, dropping nodes that share none.

    Any token-to-cell mapping gives exact results. This one keeps replication low: a token's
    ``leader`` is the smallest node with that token in its prefix. Each leader is mapped to the
    smallest leader of any of its nodes, which is then hashed into cells of about half a block.
    """
    prefix_length = size("tokens") - ceil(col("size") * percent / 100) + 1
    n_postings, total_cost = candidates.agg(F.sum(prefix_length), F.sum("cost")).first()
    n_cells = int(2 * (total_cost or 0)) + 1

    def explode_prefix(nodes: DataFrame) -> DataFrame:
        return nodes.select(
            "node", explode(F.slice("tokens", 1, prefix_length)).alias("token")
        )

    postings = explode_prefix(candidates)
    sample = Sample.of(candidates, n_postings or 0).transform(explode_prefix)
    token_leaders = (
        postings.groupBy("token")
        .agg(F.min("node").alias("leader"), count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    node_leaders = stage(
        lookup(postings, token_leaders, ["token"], "inner", sample=sample)
        .groupBy("node")
        .agg(collect_set("leader").alias("leaders"))
        .select(
            "node",
            explode("leaders").alias("leader"),
            array_min("leaders").alias("first"),
        )
    )
    cell = pmod(xxhash64(F.min("first")), lit(n_cells))
    cells = lookup(
        node_leaders, node_leaders.groupBy("leader").agg(cell.alias("cell")), ["leader"]
    )
    return candidates.join(
        cells.groupBy("node").agg(collect_set("cell").alias("cells")), "node"
    )


def _build_cell_members(nodes: DataFrame, percent: int) -> DataFrame:
    """Return one row per node and cell. A pair is counted only in its lowest shared cell.

    Nodes with the same ``home`` (lowest cell) therefore share a ``party`` in every other cell.
    """
    nodes = nodes.withColumn("home", array_min("cells"))
    home_cell, cell = col("home"), col("cell")
    return (
        _with_cliques(nodes, percent)
        .withColumn("cell", explode("cells"))
        .withColumn(
            "party", when(home_cell < cell, home_cell).when(col("in_clique"), CLIQUE)
        )
        .fillna({"party": NO_PARTY})
        .withColumn("lower_cells", F.filter("cells", lambda other: other < cell))
        .drop("home", "cells", "in_clique")
    )


def _with_cliques(nodes: DataFrame, percent: int) -> DataFrame:
    """Set ``in_clique`` for nodes in a hot home cell that are guaranteed to link to each other.

    A home cell's ``core`` is the set of tokens found in most of its nodes. Two nodes containing
    ``a`` and ``b`` of the ``c`` core tokens overlap by at least ``a + b - c``. This guarantees a
    link if each node meets the threshold when the same bound is applied against itself.
    """
    cell_stats = nodes.groupBy("home").agg(
        count("*").alias("crowd"), F.sum("cost").alias("blocks")
    )
    hot_cells = stage(cell_stats.where(col("blocks") > 2).drop("blocks"))
    if hot_cells.isEmpty():
        return nodes.withColumn("in_clique", lit(False))
    hot_cell_nodes = join_dimension(nodes, hot_cells, ["home"]).where(
        col("crowd").isNotNull()
    )
    core_tokens = (
        hot_cell_nodes.select("home", "crowd", explode("tokens").alias("token"))
        .groupBy("home", "crowd", "token")
        .count()
        .where(2 * col("count") > col("crowd"))
        .groupBy("home")
        .agg(collect_list("token").alias("core"))
    )
    min_overlap = 2 * size(array_intersect("tokens", "core")).cast("bigint") - size(
        "core"
    )
    clique_nodes = (
        lookup(hot_cell_nodes, core_tokens, ["home"], "inner", sample=Sample.of(nodes))
        .where((100 + percent) * min_overlap >= 2 * percent * col("size"))
        .select("node", lit(True).alias("in_clique"))
    )
    return join_dimension(nodes, stage(clique_nodes), ["node"])


def _compare_blocks(
    members: pa.Table, left: np.ndarray, right: np.ndarray | None, percent: int
) -> Iterator[Pairs]:
    tokens = members["tokens"].combine_chunks()
    sizes = members["size"].to_numpy()
    lower_cells = build_bitmaps(members["lower_cells"].combine_chunks())
    for a, b in find_similar_pairs(tokens, sizes, left, right, percent):
        is_lowest_shared_cell = ~(lower_cells[a] & lower_cells[b]).any(axis=1)
        yield a[is_lowest_shared_cell], b[is_lowest_shared_cell]
