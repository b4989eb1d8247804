"""Test language identification: gradient correctness and accuracy on held-out data."""

from random import Random
from zlib import crc32

import numpy as np
import pytest

from spendwatch.llm import queries
from spendwatch.llm.gru import Network
from spendwatch.llm.language import identify_languages, train_language_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_docs_df,
    collect_sorted,
    generate_text,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(0)
    langs = ["ka"] * 200 + ["lo"] * 50 + ["zu"] * 5
    texts = [generate_text(rng, 60, lang) for lang in langs]
    return make_docs_df(
        spark, [*texts, None, "123", "unlabelled"], lang=[*langs, "ka", "digits", None]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, max_rows=90, steps=40)


def collect_predictions(spark, model, texts):
    rows = collect_sorted(
        identify_languages(make_docs_df(spark, texts, score=texts), model)
    )
    return [(row["lang_pred"], row["score"]) for row in rows]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(rng.normal(0, 0.5, param.shape) for param in Network.random(3, 2, rng))
    )
    windows = rng.integers(0, 4, (5, 3))
    labels = np.array([0, 1, 1])
    weights = rng.random((5, 3))

    def compute_loss(perturbed_network):
        return -(
            np.log(perturbed_network.probabilities(windows)[labels, :, range(3)]).T
            * weights
        ).sum()

    for name, gradient in network.gradients(windows, labels, weights)._asdict().items():
        step, param = 1e-6 * rng.normal(size=gradient.shape), getattr(network, name)
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: param + sign * step}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_learns_underrepresented_language(spark, model):
    rng, langs = Random(1), list(SYLLABLES) * 20
    predictions = collect_predictions(
        spark, model, [generate_text(rng, 15, lang) for lang in langs]
    )
    assert model.languages == tuple(SYLLABLES)
    assert [lang for lang, _ in predictions] == langs


def test_scores_long_text_without_truncation(spark, model):
    rng = Random(2)
    text = generate_text(rng, 9000) + generate_text(rng, 20_000, "lo")
    ((lang, score),) = collect_predictions(spark, model, [text])
    assert lang == "lo" and 0.55 < score < 0.85


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 😀", "漢"]
    for text, (lang, score) in zip(texts, collect_predictions(spark, model, texts)):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in SYLLABLES and 0 < score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )


def test_training_is_invariant_to_partitioning_and_duplicates(labelled):
    first_network, second_network = (
        train_language_model(df, max_rows=30, steps=2).network
        for df in (labelled, labelled.union(labelled).repartition(5))
    )
    assert all(map(np.array_equal, first_network, second_network))


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(make_docs_df(spark, [], lang=[]))
    assert collect_predictions(spark, empty_model, ["word"]) == [("und", 0)]
    assert collect_predictions(spark, empty_model, []) == []


def test_held_out_accuracy_meets_threshold(spark, medium_dir):
    docs = collect_sorted(queries.read_documents(spark, medium_dir))
    predictions = collect_sorted(queries.document_languages(spark, medium_dir))
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in predictions
    )
    is_correct = [
        row["lang_pred"] == doc["lang"]
        for doc, row in zip(docs, predictions)
        if row["held_out"]
    ]
    assert np.mean(is_correct) >= 0.97
