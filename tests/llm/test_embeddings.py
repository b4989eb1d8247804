"""Test embedding near-duplicate detection against the full cosine similarity matrix."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from spendwatch.llm import queries, queries_sql
from spendwatch.llm.cover_tree import greedy_cover
from spendwatch.llm.embeddings import _compare_blocks, _route_to_cells, link_embeddings
from tests.llm.support import find_connected_components
from tests.support import assert_matches_sql, collect_row_counts


def make_embeddings_table(vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )


def make_near_duplicate_vectors():
    """Generate random vectors, clusters on both sides of the threshold, an arc, and duplicates."""
    rng = np.random.default_rng(0)
    clusters = [
        rng.normal(size=8) + rng.normal(0, stddev, (120, 8))
        for stddev in (1e-7, 0.05, 0.15, 0.3)
    ]
    angles = np.arange(0, 3, 0.3)
    arc = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 6)))
    vectors = np.concatenate(
        [rng.normal(size=(500, 8)), *clusters, arc, arc[:3], 7 * arc[:3]]
    )
    return rng.permutation(vectors).astype(np.float32)


def cluster_by_brute_force(vectors):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    labels = find_connected_components(
        [np.flatnonzero(row).tolist() for row in adjacency]
    )
    return Counter(
        (i, adjacency[i].sum(), label, i == label) for i, label in enumerate(labels)
    )


def test_matches_brute_force_with_many_cells_and_tiles(spark, as_if_huge):
    vectors = make_near_duplicate_vectors()
    result_df = link_embeddings(
        spark.createDataFrame(make_embeddings_table(vectors.tolist())), block_values=400
    )
    assert collect_row_counts(result_df) == cluster_by_brute_force(vectors)


def test_invalid_vectors_never_match_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0] * 5,
        [1, None, 0, 0, 0],
        [np.nan] * 5,
        [np.inf, 0, 0, 0, 0],
    ] * 2
    # The cosine similarity of the first two vectors is 19/20, exactly the threshold.
    valid_vectors = [
        [1, 0, 0, 0, 0],
        [19, 6, 1, 1, 1],
        [19, -6, -1, -1, -1.01],
        [1, 0],
        [2, 0],
    ]
    embeddings_df = spark.createDataFrame(
        make_embeddings_table(valid_vectors + invalid_vectors)
    )
    result_df = link_embeddings(
        embeddings_df.withColumns({"key": lit(1), "kept": lit("theirs")})
    )
    expected_matches = {
        (0, 1, 0, True),
        (1, 1, 0, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
    }
    assert set(collect_row_counts(result_df)) == expected_matches | {
        (i, 0, i, True) for i in (2, *range(5, 17))
    }


@pytest.mark.parametrize("length", [2, 64, 4096])
def test_float32_rounding_does_not_affect_matches_near_threshold(length):
    rng = np.random.default_rng(0)
    planes = np.linalg.qr(rng.normal(size=(200, length, 2))).Q
    angles = np.arccos(0.95 + rng.choice([-1e-10, 1e-10], (200, 1)))
    left = planes[..., 0]
    right = np.cos(angles) * planes[..., 0] + np.sin(angles) * planes[..., 1]
    members = pa.table({"vector": [*left, *right]})
    pair_batches = _compare_blocks(members, np.arange(200), np.arange(200, 400), 0.95)
    pairs = sorted([a, b - 200] for batch in pair_batches for a, b in zip(*batch))
    assert pairs == np.argwhere(left @ right.T >= 0.95).tolist()


def test_links_duplicate_rows_and_drops_null_keys(spark):
    result_df = link_embeddings(
        spark.createDataFrame(make_embeddings_table([[1, 2]] * 3, [4, 4, None]))
    )
    assert collect_row_counts(result_df) == {(4, 1, 4, True): 2}


def test_empty_input_returns_no_rows(spark):
    assert (
        link_embeddings(spark.createDataFrame(make_embeddings_table([]))).collect()
        == []
    )


def test_greedy_cover_satisfies_covering_and_separation_invariants():
    unit_vectors = make_near_duplicate_vectors().astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    centre_indices = greedy_cover(unit_vectors, 0.5)
    centres = unit_vectors[np.unique(centre_indices)]
    assert (
        np.linalg.norm(unit_vectors - unit_vectors[centre_indices], axis=1).max() <= 0.5
    )
    assert (np.linalg.norm(centres[:, None] - centres, axis=2) <= 0.5).sum() == len(
        centres
    )


@pytest.mark.parametrize("tangled", [False, True])
def test_query_matches_reference_sql(spark, small_dir, tmp_path, tangled):
    pq.write_table(
        make_embeddings_table([*make_near_duplicate_vectors().tolist(), None]),
        tmp_path / "embeddings.parquet",
    )
    data_dir = str(tmp_path) if tangled else small_dir
    result_df = queries.near_duplicate_embeddings(spark, data_dir)
    assert_matches_sql(result_df, queries_sql.NEAR_DUPLICATE_EMBEDDINGS, data_dir)


def test_routes_similar_pairs_to_lower_numbered_home_cell():
    vectors = make_near_duplicate_vectors()
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    routes = _route_to_cells(
        pa.array(vectors.tolist()), unit_vectors[:100], 0.95
    ).to_pylist()
    for a, b in np.argwhere(unit_vectors @ unit_vectors.T >= 0.95):
        assert (
            routes[a]["home"] >= routes[b]["home"]
            or routes[a]["home"] in routes[b]["visits"]
        )
    assert np.mean([len(route["visits"]) for route in routes]) < 15
