"""Tests for the secret-scanning automaton against ``re``. All credentials are dummy values."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from spendwatch.llm import queries
from spendwatch.llm.automaton import Automaton
from spendwatch.llm.secret_scan import RULES, find_secrets, redact_secrets
from tests.llm.support import EDGE_CASE_TEXTS, make_docs_df, collect_sorted

EXAMPLES = {
    "assign": "API_key' : 'made.up.value",
    "access": "AKIA" + "MADEUP" * 3,
    "hex": "0123456789abcdef",
    "github": "ghp_" + "MadeUp" * 6,
    "slack": "xoxb-" + "made-up-" * 3,
    "stripe": "sk_live_" + "MadeUp" * 4,
    "google": "AIza" + "made_up" * 5,
    "jwt": "eyJmadeUpHeader.eyJmadeUpClaims.madeUp",
    "bearer": "Authorization: Bearer " + "madeup" * 3,
    "url": "://someone:made-up@",
    "pem": "-----BEGIN MADE UP PRIVATE KEY-----\n" + "MadeUp" * 8,
}


def plain_spans(text):
    matches = [
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match.groupdict().get("secret", match[0]).encode()) >= rule.min_length
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, end, kind in sorted(matches)
    ]


def test_spans_match_individual_regex_results(spark):
    rng = Random(0)
    snippets = [
        *EXAMPLES.values(),
        "token",
        "PassWd",
        "toKen",
        "AKIA",
        "A" * 7,
        "abc123",
        "f" * 9,
    ]
    snippets += ["=", ":", " ", " " * 300, '"', "é", "😀", "\n"] * 3
    texts = ["".join(rng.choices(snippets, k=rng.randrange(25))) for _ in range(2000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "0" * 8,
        "0" * 8,
        "token=token: hidden.by.the.first",
        "é" + "f" * 200_000,
    ]
    rows = collect_sorted(find_secrets(make_docs_df(spark, texts, secrets=texts)))
    assert [row["secrets"] for row in rows] == list(map(plain_spans, texts))
    assert {span["kind"] for row in rows for span in row["secrets"]} == set(EXAMPLES)


def test_minimum_lengths_are_inclusive(spark):
    texts = ["token=" + "x" * 12, "AKIA" + "X" * 14, "a" * 16]
    rows = collect_sorted(
        find_secrets(make_docs_df(spark, texts + [text[:-1] for text in texts]))
    )
    assert [len(row["secrets"]) for row in rows] == [1, 1, 1, 0, 0, 0]


def test_redaction_replaces_only_the_secret(spark):
    cases = {text: text for text in EDGE_CASE_TEXTS}
    cases[f'é token = "zz{"ab" * 10}" and {"0" * 16}'] = (
        'é token = "[REDACTED]" and [REDACTED]'
    )
    cases["db://someone:made-up@host"] = "db://someone:[REDACTED]@host"
    rows = collect_sorted(redact_secrets(make_docs_df(spark, list(cases))))
    assert [row["text"] for row in rows] == list(cases.values())


@pytest.mark.parametrize(
    "pattern", ["(a|b)*abb", "a{2,4}[^a]?c", "(ab*)+(?i:C).", "(a*)*b"]
)
def test_single_pass_finds_all_match_starts(pattern):
    text = "".join(Random(0).choices("aabbc\n", k=3000))
    automaton = Automaton.of_starts(["never", pattern])
    states = automaton.states(np.frombuffer(text.encode(), np.uint8)[::-1])[::-1]
    expected = [match.start() for match in re.finditer(f"(?={pattern})", text)]
    assert np.flatnonzero(automaton.accepts[states] == 0b10).tolist() == expected


def test_equivalent_patterns_minimize_to_same_state_count():
    # Four live states plus the dead state.
    for pattern in ("(a|b)*abb", "(a*b*)*abb|babb"):
        assert len(Automaton.anchored(pattern).moves) == 5


def test_rejects_backreferences():
    with pytest.raises(ValueError, match="can't use"):
        Automaton.anchored(r"(a)\1")


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(redact_secrets(make_docs_df(spark, []))).collect() == []


def test_document_secrets_returns_spans_counts_and_digests(spark, small_dir):
    docs = collect_sorted(queries.read_documents(spark, small_dir))
    for doc, row in zip(
        docs, collect_sorted(queries.document_secrets(spark, small_dir)), strict=True
    ):
        expected_spans = ",".join(
            "{kind}:{start}:{end}".format(**span) for span in plain_spans(doc["text"])
        )
        assert (row["spans"], row["n_hex"]) == (
            expected_spans,
            expected_spans.count("hex"),
        )
        assert row["base_sha256"] == sha256(expected_spans.encode()).hexdigest()
