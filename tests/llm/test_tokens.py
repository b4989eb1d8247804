"""Tests for BPE and token counts against the tokenizers and sentencepiece libraries."""

import json
from base64 import b64encode
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from spendwatch.llm import fragments, piece_vocabulary, queries
from spendwatch.llm.bpe import decode_tokens, encode_texts
from spendwatch.llm.piece_vocabulary import PieceVocabulary
from spendwatch.llm.token_counts import count_tokens
from spendwatch.llm.vocabulary import SPLIT_PUNCTUATION, Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted,
    generate_text,
)


@pytest.fixture(
    scope="module", params=[queries.TRAINING_VOCABULARY, queries.COUNTING_VOCABULARY]
)
def vocabulary(request):
    return Vocabulary.load(request.param)


@pytest.fixture(scope="module")
def piece_model():
    return PieceVocabulary.load("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    """Return edge cases, random Unicode strings and words far longer than any token."""
    rng = Random(0)
    whitespace = [
        chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()
    ]
    snippets = [
        *map(chr, range(0x320)),
        *whitespace * 4,
        *["'s", " ", "漢。", "<|endoftext|>", "aaa"] * 40,
    ]
    unicode_chars = [
        chr(codepoint)
        for codepoint in range(0x20000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    random_texts = [
        "".join(rng.choices(pool, k=30))
        for pool in [snippets, snippets, unicode_chars] * 700
    ]
    run_pools = (
        ["a", "aa", "b", "o" * 70, "ha" * 40],
        ["-", "=", "." * 33, "-" * 200],
        "abcdeethin",
    )
    long_texts = [
        "a" * 10_001,
        generate_text(rng, 50_000),
        *("".join(rng.choices(pool, k=900)) for pool in run_pools),
    ]
    non_whitespace = [snippet for snippet in snippets if not snippet.isspace()] + [
        *SPLIT_PUNCTUATION,
        *"aZ09'",
        "'ll",
    ] * 30
    minified_texts = ["".join(rng.choices(non_whitespace, k=2000)) for _ in range(40)]
    return EDGE_CASE_TEXTS + random_texts + long_texts + minified_texts


def encode_with_reference_tokenizer(vocabulary, texts):
    non_null_texts = [text or "" for text in texts]
    encodings = vocabulary.tokenizer().encode_batch(
        non_null_texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_encoding_and_decoding_match_reference_tokenizer(spark, vocabulary, texts):
    docs_df = make_docs_df(spark, texts, token_ids=texts, decoded=texts)
    rows = collect_sorted(decode_tokens(encode_texts(docs_df, vocabulary), vocabulary))
    expected_ids = encode_with_reference_tokenizer(vocabulary, texts)
    assert [
        np.frombuffer(row["token_ids"], "<u4").tolist() for row in rows
    ] == expected_ids
    assert [row["n_tokens"] for row in rows] == list(map(len, expected_ids))
    expected_texts = vocabulary.tokenizer().decode_batch(
        expected_ids, skip_special_tokens=False
    )
    assert [row["decoded"] for row in rows] == expected_texts


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, vocabulary):
    id_lists = [
        [],
        [999_999],
        [158, 999_999, 64],
        *np.random.default_rng(0).integers(0, 600, (50, 6)),
    ]
    rows = [(np.array(ids, "<u4").tobytes(),) for ids in id_lists] + [(None,)]
    actual = decode_tokens(
        spark.createDataFrame(rows, "token_ids binary"), vocabulary
    ).collect()
    expected = vocabulary.tokenizer().decode_batch([*map(list, id_lists), []], False)
    assert [row.decoded for row in actual] == expected


def test_counts_match_reference_tokenizer(spark, vocabulary, texts):
    counts_df = count_tokens(
        make_docs_df(spark, texts, n_tokens=texts), vocabulary, limit=1
    )
    assert [
        (row["n_bytes"], row["n_tokens"], row["over_limit"])
        for row in collect_sorted(counts_df)
    ] == [
        (len((text or "").encode()), len(ids), len(ids) > 1)
        for text, ids in zip(texts, encode_with_reference_tokenizer(vocabulary, texts))
    ]


def test_counts_match_sentencepiece(spark, piece_model, texts):
    rows = collect_sorted(
        count_tokens(make_docs_df(spark, texts, n_tokens=texts), piece_model)
    )
    expected = piece_model.processor().encode([text or "" for text in texts])
    assert [row["n_tokens"] for row in rows] == list(map(len, expected))
    assert count_tokens(make_docs_df(spark, []), piece_model).collect() == []


def test_splitting_at_word_boundaries_preserves_tokens(monkeypatch, piece_model, texts):
    monkeypatch.setattr(piece_vocabulary, "STRETCH_CHARS", 1)
    encode = piece_model.processor().encode
    num_splits = 0
    for text in filter(None, texts):
        chunks = list(piece_vocabulary.split_into_chunks(text))
        assert [token for chunk in chunks for token in encode(chunk)] == encode(text)
        num_splits += len(chunks) - 1
    assert piece_model.may_cut() and num_splits > 50_000


def test_unknown_tokenizer_counts_without_splitting_and_rejects_encoding(spark):
    settings = Vocabulary.load(queries.COUNTING_VOCABULARY).settings()
    settings["pre_tokenizer"]["add_prefix_space"] = True
    unknown_vocabulary = Vocabulary(json.dumps(settings))
    docs_df = make_docs_df(spark, EDGE_CASE_TEXTS)
    counts = [
        row["n_tokens"]
        for row in collect_sorted(count_tokens(docs_df, unknown_vocabulary))
    ]
    assert counts == list(
        map(len, encode_with_reference_tokenizer(unknown_vocabulary, EDGE_CASE_TEXTS))
    )
    with pytest.raises(ValueError, match="known word pattern"):
        encode_texts(docs_df, unknown_vocabulary)


def test_splits_long_texts_without_whitespace():
    texts = [
        b64encode(Random(0).randbytes(100_000)),
        b'{"a":[1,2]},' * 10_000,
        b"short,text",
    ]
    text_fragments, offsets = fragments.split_into_fragments(pa.array(texts))
    assert b"".join(text_fragments.to_pylist()) == b"".join(texts)
    assert max(map(len, text_fragments.to_pylist())) <= fragments.LONG_RUN_BYTES
    assert np.diff(offsets)[-1] == 1


@pytest.mark.parametrize(
    "phrase", ["これはテストです。\n", "一二三，", "გამარჯობა ", "ሰላም "]
)
def test_splits_long_texts_in_non_latin_scripts(phrase):
    text_fragments, _ = fragments.split_into_fragments(pa.array([phrase * 5000]))
    assert max(map(len, text_fragments.to_pylist())) <= len(phrase.encode())


def test_splitting_after_any_character_preserves_tokens(vocabulary):
    codepoints = [
        *range(0x80, 0x3200),
        *range(0x3200, 0xD800, 37),
        *range(0xFE00, 0x10100),
    ]
    texts = [
        "{0}  {0}\n\n{0}。{0}，'s".format(chr(codepoint)) for codepoint in codepoints
    ]
    text_fragments, _ = fragments.split_into_fragments(pa.array(texts))
    fragment_tokens = encode_with_reference_tokenizer(
        vocabulary, text_fragments.cast(pa.string()).to_pylist()
    )
    assert np.array_equal(
        np.concatenate(fragment_tokens),
        np.concatenate(encode_with_reference_tokenizer(vocabulary, texts)),
    )


def test_tokenizer_with_splittable_added_token_has_no_word_rule(vocabulary):
    settings = vocabulary.settings()
    settings["added_tokens"][0]["content"] = "<|made.up|>"
    assert (
        vocabulary.word_rule() and Vocabulary(json.dumps(settings)).word_rule() is None
    )


def test_fragment_cache_returns_correct_results_after_eviction(monkeypatch):
    monkeypatch.setattr(fragments, "REMEMBERED_BYTES", 40)
    cache = fragments.FragmentCache(lambda misses: misses, pa.binary())
    rng = Random(0)
    for _ in range(20):
        batch = pa.array(generate_text(rng, rng.randrange(12)).split(), pa.binary())
        assert cache(batch) == batch


def test_empty_input_returns_no_rows(spark, vocabulary):
    encoded_df = encode_texts(make_docs_df(spark, []), vocabulary)
    assert (
        count_tokens(decode_tokens(encoded_df, vocabulary), vocabulary).collect() == []
    )


def test_query_digests_and_counts_match_reference_tokenizer(spark, small_dir):
    texts = [
        row["text"] for row in collect_sorted(queries.read_documents(spark, small_dir))
    ]
    id_lists = encode_with_reference_tokenizer(
        Vocabulary.load(queries.TRAINING_VOCABULARY), texts
    )
    digests = [
        row["ids_sha256"]
        for row in collect_sorted(queries.bpe_round_trip(spark, small_dir))
    ]
    assert digests == [
        sha256(np.array(ids, "<u4").tobytes()).hexdigest() for ids in id_lists
    ]
    id_lists = encode_with_reference_tokenizer(
        Vocabulary.load(queries.COUNTING_VOCABULARY), texts
    )
    counts = [
        row["n_tokens"]
        for row in collect_sorted(queries.token_counts(spark, small_dir))
    ]
    assert counts == list(map(len, id_lists))
