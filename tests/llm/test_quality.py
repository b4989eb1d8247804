"""Tests for the quality rules against a Python reference, and the classifier on held-out data."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from spendwatch.llm import logistic, queries
from spendwatch.llm.logistic import Classifier, platt_scaling
from spendwatch.llm.quality import score_quality, train_quality_model
from spendwatch.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_values

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, quality int")


def test_counts_match_reference_and_only_rules_apply_without_labels(spark):
    rng = Random(0)
    snippets = [
        "a",
        "b",
        "A",
        "é",
        "#<",
        "a" * 9,
        "a" * 8,
        "\0",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        " ",
    ]
    half_repeated = " ".join(map(str, [*range(15), *range(45)]))
    texts = [
        *EDGE_CASE_TEXTS,
        half_repeated,
        half_repeated[:-3],
        generate_text(rng, 80_000),
        "x" * 300_000,
    ]
    texts += [" ".join(map(str, range(count))) for count in (49, 50)]
    texts += ["".join(rng.choices(snippets, k=rng.randrange(300))) for _ in range(300)]
    docs_df = make_docs_df(spark, texts, kept=texts, key=texts)
    rows = collect_sorted(
        score_quality(docs_df, train_quality_model(docs_df, make_labels_df(spark, [])))
    )
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == list(
        map(plain_counts, texts)
    )
    assert all(row["kept"] != row["base_failed"] for row in rows)


def test_classifier_detects_junk_despite_noisy_null_and_unmatched_labels(spark):
    rng = Random(1)
    # Every fifth text is synthetic junk, and every twenty-third label is flipped.
    is_good = [doc_id % 5 > 0 for doc_id in range(600)]
    texts = [
        generate_text(rng, 80).replace(" ", " " if good else " | ") for good in is_good
    ]
    labels = [
        (doc_id, int(is_good[doc_id] != (doc_id % 23 == 0))) for doc_id in range(400)
    ]
    docs_df = make_docs_df(spark, texts)
    edge_case_labels = [(400, None), (None, 0), (9999, 0), labels[1]]
    model = train_quality_model(
        docs_df, make_labels_df(spark, labels + edge_case_labels)
    )
    assert [row["kept"] for row in collect_sorted(score_quality(docs_df, model))][
        400:
    ] == is_good[400:]


@pytest.mark.parametrize(
    ("bound", "rows"), [({"max_rows": 7}, 7), ({"max_bytes": 1000}, 5)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bound, rows):
    monkeypatch.setattr(Classifier, "fit", lambda examples, *_: len(examples))
    docs_df = make_docs_df(spark, [" ".join(map(str, range(100, 150)))] * 60)
    assert (
        train_quality_model(
            docs_df, make_labels_df(spark, zip(range(60), [1] * 60)), **bound
        )
        == rows
    )


def test_features_are_independent_of_adjacent_rows_and_chunk_size(monkeypatch):
    def extract_features(texts, row_index):
        batch = pa.array(texts)
        return np.array(
            logistic.get_example(
                logistic.extract_hashed_ngrams(batch, Words.of(batch)), row_index
            )
        )

    text = generate_text(Random(2), 40, "zu")
    expected = extract_features([text], 0)
    monkeypatch.setattr(logistic, "_STRETCH", 7)
    assert np.array_equal(extract_features(["before", "", text, "after"], 2), expected)


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-(0.5 * margins - 1)))
    assert platt_scaling(margins, labels) == pytest.approx((0.5, -1), abs=0.05)


def test_empty_input_returns_no_rows(spark):
    docs_df = make_docs_df(spark, [])
    assert score_quality(
        docs_df, train_quality_model(docs_df, make_labels_df(spark, [(1, 1)]))
    ).isEmpty()


def test_classifier_is_accurate_on_held_out_labels(spark, medium_dir):
    docs_df = queries.read_documents(spark, medium_dir)
    labels_df = queries.read_labels(spark, medium_dir)
    scored_df = score_quality(
        docs_df, train_quality_model(docs_df, labels_df.where("doc_id % 3 > 0"))
    )
    held_out_df = scored_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id").where(
        "NOT base_failed"
    )
    assert (
        np.mean(
            collect_sorted_values(
                held_out_df.selectExpr("kept = (quality = 1) AS met"), "met"
            )
        )
        >= 0.97
    )


def test_document_quality_matches_reference_for_every_document(spark, small_dir):
    texts = [
        row["text"] for row in collect_sorted(queries.read_documents(spark, small_dir))
    ]
    rows = collect_sorted(queries.document_quality(spark, small_dir))
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == list(
        map(plain_counts, texts)
    )
