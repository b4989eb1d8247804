"""Test corpus builds: tokenized output, tracking of removed documents, and resuming runs."""

from random import Random

import numpy as np
import pytest

from spendwatch.llm import queries
from spendwatch.llm.corpus import PIECES, REMOVED, SEQUENCES, build_corpus
from spendwatch.llm.vocabulary import Vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, make_docs_df, generate_text
from tests.support import group_rows, collect_as_dict, collect_sorted_values

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(Random(seed), 300 * seed) for seed in range(12)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    make_docs_df(spark, TEXTS).write.parquet(f"{path}/documents.parquet")
    return str(path)


def make_doc_exclusion_filter(doc_id):
    return lambda spark, docs_df, data_dir: docs_df.where(docs_df.doc_id != doc_id)


def failing(spark, docs_df, data_dir):
    raise RuntimeError("stopped")


def test_shards_contain_every_retained_document(folder, store):
    funnel_df = build_corpus(
        folder,
        [
            ("first", make_doc_exclusion_filter(3)),
            ("second", make_doc_exclusion_filter(12)),
        ],
        store,
        shards=3,
    )
    assert [(row.stage, row.documents) for row in funnel_df.collect()] == [
        ("input", 20),
        ("first", 19),
        ("second", 18),
    ]
    assert collect_as_dict(store.read(REMOVED), "doc_id", "stage") == {
        3: "first",
        12: "second",
    }
    assert set(collect_sorted_values(store.read(SEQUENCES), "shard")) == {0, 1, 2}

    tokenizer = Vocabulary.load(queries.TRAINING_VOCABULARY).tokenizer()
    sequences = collect_as_dict(store.read(SEQUENCES), "sequence_id", "token_ids")
    pieces_by_doc = group_rows(
        store.read(PIECES).toArrow().sort_by("piece").to_pylist(), "doc_id"
    )
    assert len(pieces_by_doc) == 18
    for doc_id, pieces in pieces_by_doc.items():
        token_arrays = [
            np.frombuffer(
                sequences[piece["sequence_id"]],
                "<u4",
                piece["length"],
                4 * piece["offset"],
            )
            for piece in pieces
        ]
        expected = tokenizer.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids
        assert np.concatenate(token_arrays).tolist() == [
            *expected,
            queries.END_OF_DOCUMENT,
        ]


def test_retry_resumes_and_failed_run_preserves_previous_corpus(folder, store):
    with pytest.raises(RuntimeError, match="stopped"):
        build_corpus(
            folder,
            [("first", make_doc_exclusion_filter(3)), ("second", failing)],
            store,
            run_id="a",
        )
    assert set(store.snapshot().tables) == {"first"}

    build_corpus(
        folder,
        [("first", failing), ("second", make_doc_exclusion_filter(12))],
        store,
        run_id="a",
    )
    completed_snapshot = store.snapshot()
    build_corpus(folder, [("first", failing), ("second", failing)], store, run_id="a")
    assert store.latest_version() == completed_snapshot.version

    with pytest.raises(RuntimeError, match="stopped"):
        build_corpus(
            folder,
            [("first", make_doc_exclusion_filter(4)), ("second", failing)],
            store,
            run_id="b",
        )
    assert store.snapshot().tables[SEQUENCES] == completed_snapshot.tables[SEQUENCES]
    assert collect_sorted_values(store.read(REMOVED), "doc_id") == [3, 12]


def test_filtering_out_all_documents_produces_empty_corpus(folder, store):
    funnel_df = build_corpus(
        folder, [("all", lambda spark, docs_df, data_dir: docs_df.limit(0))], store
    )
    assert tuple(funnel_df.collect()[-1]) == (1, "all", 0, 0)
    assert store.read(SEQUENCES).isEmpty() and store.read(REMOVED).count() == len(TEXTS)
