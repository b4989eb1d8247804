"""Test the Jaccard similarity join against a brute-force comparison of Python sets."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from spendwatch.llm import jaccard, queries, queries_sql
from spendwatch.llm.jaccard import drop_near_duplicates, jaccard_join
from spendwatch.llm.links import CLIQUE
from spendwatch.llm.signature_tree import find_similar_pairs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    make_docs_df,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql, collect_row_counts


def cluster_by_brute_force(texts):
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    adjacency = [[] for _ in texts]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and b
            and 100 * (overlap := len(a & b)) >= 75 * (len(a) + len(b) - overlap)
        ):
            adjacency[i].append(j)
            adjacency[j].append(i)
    return Counter(
        zip(
            range(len(texts)),
            map(len, shingle_sets),
            find_connected_components(adjacency),
            map(len, adjacency),
        )
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["x", "y", str(rng.random())])
    return " ".join(words)


def make_near_duplicate_texts():
    """Generate texts with varying degrees of similarity.

    Includes variants on both sides of the threshold, a chain of overlapping texts, duplicates,
    and texts with shared passages.
    """
    rng = Random(0)
    original = generate_text(rng, 120)
    long_text = generate_text(rng, 30_000)
    texts = [apply_random_edits(rng, original, rng.randrange(5)) for _ in range(150)]
    chain_words = generate_text(rng, 500).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)]
    passages = [generate_text(rng, 40) for _ in range(5)]
    for _ in range(80):
        texts.append(
            " ".join([*rng.sample(passages, 2), generate_text(rng, rng.randrange(15))])
        )
    texts += [
        original.upper(),
        original.replace(" ", "\n"),
        long_text,
        apply_random_edits(rng, long_text, 100),
    ]
    texts += (
        [generate_text(rng, 30) for _ in range(30)]
        + EDGE_CASE_TEXTS * 2
        + ["ONE", "one two", "ä", "Ä"]
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "sizes", [{}, {"block_places": 16, "range_bytes": 1500}], ids=str
)
def test_links_and_components_match_brute_force(spark, sizes, request):
    if sizes:
        request.getfixturevalue("as_if_huge")
    texts = make_near_duplicate_texts()
    assert collect_row_counts(
        jaccard_join(make_docs_df(spark, texts), **sizes)
    ) == cluster_by_brute_force(texts)


def test_threshold_is_inclusive(spark):
    texts = ["a b c d e f g", "a b c d e f g h", "1 2 3 4 5 6", "1 2 3 4 5 6 7"]
    result_df = jaccard_join(
        make_docs_df(spark, texts, key=texts, size=texts, fingerprint=texts)
    )
    assert set(collect_row_counts(result_df)) == {
        (0, 3, 0, 1),
        (1, 4, 0, 1),
        (2, 2, 2, 0),
        (3, 3, 3, 0),
    }


def test_links_near_duplicate_clique_without_pairwise_comparison(spark, monkeypatch):
    original_link_nodes = jaccard.link_nodes
    party_counts = Counter()

    def spy_link_nodes(members_df, compare):
        party_counts.update(row.party for row in members_df.select("party").collect())
        return original_link_nodes(members_df, compare)

    monkeypatch.setattr(jaccard, "link_nodes", spy_link_nodes)
    rng = Random(1)
    original = generate_text(rng, 200)
    texts = [f"{apply_random_edits(rng, original, 1)} {i}" for i in range(400)]
    result_df = jaccard_join(make_docs_df(spark, texts), block_places=32)
    assert set(collect_row_counts(result_df, "component_id", "n_links")) == {(0, 399)}
    assert party_counts[CLIQUE] == 400


@pytest.mark.parametrize("two_sides", [False, True])
def test_signature_tree_does_not_prune_similar_pairs(two_sides):
    rng = Random(2)
    token_sets = [set(rng.sample(range(12), rng.randint(1, 10))) for _ in range(150)]
    left, right = (
        (np.arange(37), np.arange(37, 150)) if two_sides else (np.arange(150), None)
    )
    sizes = np.array([len(tokens) for tokens in token_sets])
    pair_batches = find_similar_pairs(
        pa.array(map(sorted, token_sets)), sizes, left, right, 60
    )
    assert sorted(
        tuple(sorted(pair)) for a, b in pair_batches for pair in zip(a, b)
    ) == [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(token_sets), 2)
        if 100 * len(a & b) >= 60 * len(a | b) and (not two_sides or i < 37 <= j)
    ]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [(1, "a"), (1, "a"), (2, "A"), (3, None), (4, None), (None, "a"), (5, "b")]
    ids, texts = zip(*rows)
    docs_df = make_docs_df(spark, texts, ids).withColumns(
        {"row": lit(7), "first": lit(8)}
    )
    expected = [(1, "a"), (3, None), (4, None), (None, "a"), (5, "b")]
    assert collect_row_counts(drop_near_duplicates(docs_df)) == Counter(
        (*row, 7, 8) for row in expected
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    assert collect_row_counts(
        jaccard_join(make_docs_df(spark, texts))
    ) == cluster_by_brute_force(texts)


def test_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.near_duplicate_documents(spark, medium_dir)
    assert_matches_sql(result_df, queries_sql.NEAR_DUPLICATE_DOCUMENTS, medium_dir)
