"""Exact near-duplicate detection for embeddings by cosine similarity.

Identical vectors are deduplicated into one node. Each node is assigned to the cell of its nearest
pivot (its ``home``) and replicated to lower-numbered cells whose boundary is within the distance
threshold. Within each cell, ``cover_tree`` finds the pairs, and ``links`` counts and connects them.

Pruning depends on the data. Clustered vectors are replicated to few cells. Uniformly distributed
high-dimensional vectors are close to most boundaries, so the work becomes quadratic, as with any
exact search. Memory per task stays bounded either way.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from spendwatch.llm import ragged
from spendwatch.llm.batches import struct_array
from spendwatch.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    find_close_pairs,
    cosine_to_distance,
    greedy_cover,
)
from spendwatch.llm.links import (
    CLIQUE,
    NO_PARTY,
    Pairs,
    link_nodes,
    get_blocks_per_tile,
)
from spendwatch.operators.joins import join_dimension
from spendwatch.sources.scratch import stage

# Maximum number of vector components in the pivot sample, and therefore in the pivots.
MAX_SAMPLED_VALUES = 1 << 21
_SAMPLES_PER_PIVOT = 8
_MIN_SAMPLE_SIZE = 1024
_COSINES_PER_BATCH = 1 << 20
_REPLICA_GROUP = 0


def link_embeddings(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    *,
    min_cosine: float = 0.95,
    block_values: int = 1 << 18,
) -> DataFrame:
    """Return the integer key, ``n_links``, ``component_id`` and ``kept`` flag for each row.

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine``.
    ``n_links`` counts a row's direct neighbours, ``component_id`` is the smallest key in its
    connected component, and ``kept`` marks the row with that key. ``block_values`` controls task
    size and does not affect the result.

    Null or zero vectors and vectors with a null or non-finite component have no links, and vectors
    of different lengths are never linked. Duplicate rows count as ordinary copies. Different
    vectors that share a key may be connected through it. Rows with a null key can't be identified
    and are dropped. Other columns are ignored.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("The least cosine must lie between 0 and 1.")
    values = col("vector")
    is_finite = forall(values, lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists(values, lambda value: value != 0)
    hashes = (F.hex(xxhash64(lit(seed), values)) for seed in range(2))
    fingerprinted = (
        df.select(col(key).cast("bigint").alias("key"), col(vector).alias("vector"))
        .where(col("key").isNotNull())
        .withColumn("fingerprint", when(is_valid, concat_ws(":", *hashes)))
    )
    with_nodes = stage(_with_node_ids(fingerprinted))
    members = _build_cell_members(
        _deduplicate_vectors(with_nodes), min_cosine, block_values
    )
    linked = stage(link_nodes(members, partial(_compare_blocks, min_cosine=min_cosine)))

    component = coalesce("component", "node", "key")
    return join_dimension(with_nodes.drop("vector"), linked, ["node"]).select(
        col("key").alias(key),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        component.alias("component_id"),
        (component == col("key")).alias("kept"),
    )


def _with_node_ids(df: DataFrame) -> DataFrame:
    """Add each vector's row count (``copies``) and, if it is valid, its smallest key (``node``).

    Only rows with that key keep their vector.
    """
    is_valid = col("fingerprint").isNotNull()
    duplicates = stage(
        df.where(is_valid)
        .groupBy("fingerprint")
        .agg(F.min("key").alias("node"), F.count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    node = when(is_valid, coalesce("node", "key"))
    return join_dimension(df, duplicates, ["fingerprint"]).select(
        "key",
        node.alias("node"),
        coalesce("copies", lit(1)).alias("copies"),
        when(node == col("key"), col("vector")).alias("vector"),
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Return one row per distinct vector, shuffling only the vectors that have duplicates."""
    canonical = df.where(col("vector").isNotNull()).drop("key")
    is_unique = col("copies") == 1
    return canonical.where(is_unique).union(
        stage(canonical.where(~is_unique).distinct())
    )


def _build_cell_members(
    nodes: DataFrame, min_cosine: float, block_values: int
) -> DataFrame:
    """Return one row for each node's home cell and one for each cell it is replicated to."""
    pivots = _select_pivots(nodes, cosine_to_distance(min_cosine), block_values)
    batch_size = max(1, _COSINES_PER_BATCH // max(pivots.shape))

    @arrow_udf("home bigint, is_central boolean, visits array<bigint>")
    def route(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), batch_size):
                yield _route_to_cells(
                    vectors[start : start + batch_size], pivots, min_cosine
                )

    routed = stage(nodes.select("*", inline(array(route("vector")))))
    home_group = when(col("is_central"), CLIQUE).otherwise(NO_PARTY)
    return (
        routed.withColumn("cell", explode(array_append("visits", col("home"))))
        .withColumn(
            "party",
            when(col("cell") == col("home"), home_group).otherwise(_REPLICA_GROUP),
        )
        .withColumn("cost", size("vector") / block_values)
        .drop("home", "is_central", "visits")
    )


def _select_pivots(nodes: DataFrame, radius: float, block_values: int) -> np.ndarray:
    """Return centroids of a bounded sample's largest clusters. They only affect partitioning."""
    length_counts = nodes.groupBy(size("vector").alias("length")).count()
    dim, count = length_counts.orderBy(desc("count"), "length").first() or (1, 0)
    # Cell sizes vary, so target two thirds of a tile on average to fit most cells in one tile.
    n_blocks = count * dim / block_values
    n_pivots = (
        int(1.5 * n_blocks / get_blocks_per_tile(nodes.sparkSession, n_blocks)) + 1
    )
    n_samples = min(
        max(_SAMPLES_PER_PIVOT * n_pivots, _MIN_SAMPLE_SIZE), MAX_SAMPLED_VALUES // dim
    )
    bucket = pmod(xxhash64("node"), lit(count + 1))
    sampled = nodes.where((size("vector") == dim) & (bucket < n_samples))
    sample = (
        sampled.orderBy(bucket, "node")
        .limit(n_samples)
        .toArrow()["vector"]
        .combine_chunks()
    )
    if len(sample) == 0:
        return np.eye(1, dim)
    unit_vectors = _unit(_to_scaled_matrix(sample))
    assignments = greedy_cover(unit_vectors, radius)
    centres, sizes = np.unique(assignments, return_counts=True)
    sums = np.zeros_like(unit_vectors)
    np.add.at(sums, assignments, unit_vectors)
    return _unit(sums[centres[np.argsort(-sizes, kind="stable")[:n_pivots]]])


def _route_to_cells(
    vectors: pa.Array, pivots: np.ndarray, min_cosine: float
) -> pa.Array:
    """Assign vectors to cells. Each vector length other than the pivots' gets a single cell."""
    lengths = pc.list_value_length(vectors).to_numpy().astype(np.int64)
    same_dim = lengths == pivots.shape[1]
    home_cells = -lengths
    is_central = np.zeros(len(vectors), bool)
    replica_mask = np.zeros((len(vectors), len(pivots)), bool)
    if same_dim.any():
        cosines = _unit(_to_scaled_matrix(vectors.filter(same_dim))) @ pivots.T
        nearest = cosines.argmax(axis=1)
        max_cosine = cosines.max(axis=1)
        # Distance to a cell boundary is the cosine gap divided by the distance between the pivots.
        max_gap = (
            cosine_to_distance(min_cosine)
            * cosine_to_distance(pivots[nearest] @ pivots.T)
            + DISTANCE_TOLERANCE
        )
        is_lower = np.arange(len(pivots)) < nearest[:, None]
        replica_mask[same_dim] = is_lower & (max_cosine[:, None] - cosines <= max_gap)
        home_cells[same_dim] = nearest
        # Vectors within half the threshold angle of their pivot form a clique.
        is_central[same_dim] = (
            max_cosine >= np.sqrt((1 + min_cosine) / 2) + DISTANCE_TOLERANCE**2
        )
    bounds = ragged.lengths_to_bounds(replica_mask.sum(axis=1)).astype(np.int32)
    replica_cells = pa.ListArray.from_arrays(
        bounds, np.flatnonzero(replica_mask) % len(pivots)
    )
    return struct_array(home=home_cells, is_central=is_central, visits=replica_cells)


def _compare_blocks(
    members: pa.Table, left: np.ndarray, right: np.ndarray | None, min_cosine: float
) -> Iterator[Pairs]:
    vectors = _to_scaled_matrix(members["vector"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = _unit(vectors)
    max_dist = cosine_to_distance(min_cosine)
    # A larger radius would prune nothing on the unit sphere.
    left_tree = CoverTree(unit_vectors[left], 2 * max_dist)
    right_tree = (
        left_tree if right is None else CoverTree(unit_vectors[right], 2 * max_dist)
    )
    for a, b, cosines in find_close_pairs(left_tree, right_tree, max_dist):
        a = left[a]
        b = (left if right is None else right)[b]
        # Normalization adds rounding error, so recompute borderline cosines from the vectors.
        borderline = np.flatnonzero(cosines < min_cosine + DISTANCE_TOLERANCE)
        dot_products = np.vecdot(vectors[a[borderline]], vectors[b[borderline]])
        cosines[borderline] = dot_products / (
            norms[a[borderline]] * norms[b[borderline]]
        )
        is_match = (cosines >= min_cosine) & ((a < b) | (right is not None))
        yield a[is_match], b[is_match]


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, scaled by powers of two for safe squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
