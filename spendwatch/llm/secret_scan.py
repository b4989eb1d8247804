"""Find and redact credentials, with all rules in one automaton and one pass over the bytes."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from spendwatch.llm import ragged
from spendwatch.llm.automaton import SEPARATOR, Automaton
from spendwatch.llm.batches import annotate, batch_udf, struct_array
from spendwatch.llm.expressions import text_or_empty

SCAN_BYTES = 1 << 20


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret, using non-overlapping leftmost-longest matching.

    The secret is the capture group named ``secret`` if present, otherwise the whole match. A match
    whose secret is shorter than ``min_length`` bytes is discarded, and the search resumes after it.
    """

    kind: str
    pattern: str
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Documented formats of common credentials.
FORMAT_RULES = (
    Rule("github", r"gh[opsru]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 24),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_.-]+", 30),
    Rule("bearer", r"Authorization: Bearer (?P<secret>[A-Za-z0-9+/_.=-]+)", 16),
    Rule("url", r"://[^\x00- :/@]+:(?P<secret>[^\x00- :/@]+)@", 3),
    Rule(
        "pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?P<secret>[A-Za-z0-9+/=\r\n]+)", 32
    ),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each match. Requires no shuffle.

    Offsets are in code points and the end is exclusive. Matches are sorted by start, then by rule
    order; matches of different rules may overlap. Null and empty texts have no matches. All rows,
    including duplicates, and other columns are preserved; an existing ``secrets`` is replaced.
    """
    scanner = Scanner(rules)
    schema = "secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return annotate(docs, text, lambda: scanner.spans, schema, SCAN_BYTES)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text: str = "text",
    mark: str = "[REDACTED]",
) -> DataFrame:
    """Replace secrets with ``mark``, merging overlaps. Other texts and nulls are unchanged."""
    redact_batch = partial(Scanner(rules).redacted, mark=mark)
    redact_udf = batch_udf(
        docs.sparkSession, lambda: redact_batch, "string", SCAN_BYTES
    )
    return docs.withColumn(text, coalesce(redact_udf(text_or_empty(text)), text))


class Scanner:
    """Finds match starts for all rules in one backward pass, then rescans only the matches."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = tuple(rules)
        self._starts = Automaton.of_starts([rule.pattern for rule in rules])
        self._extents = [Automaton.anchored(rule.pattern) for rule in rules]

    def spans(self, texts: pa.Array) -> pa.Array:
        data, bounds = _flatten_with_separators(texts)
        starts, rule_ids, ends, _, _ = self._matches(data).T
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        match_bounds = np.searchsorted(starts, bounds)
        text_starts = to_char_offsets(bounds)[ragged.segment_ids(match_bounds)]
        spans = struct_array(
            kind=pa.array([rule.kind for rule in self._rules], pa.string()).take(
                rule_ids
            ),
            start=to_char_offsets(starts) - text_starts,
            end=to_char_offsets(ends) - text_starts,
        )
        return struct_array(
            secrets=pa.ListArray.from_arrays(match_bounds.astype(np.int32), spans)
        )

    def redacted(self, texts: pa.Array, mark: str) -> pa.Array:
        """Return the redacted texts, with null for texts that contain no secrets."""
        data, bounds = _flatten_with_separators(texts)
        secrets = sorted(self._matches(data)[:, 3:].tolist())
        match_bounds = np.searchsorted([start for start, _ in secrets], bounds)
        results = [None] * len(texts)
        for row in np.flatnonzero(np.diff(match_bounds)):
            clean_parts, cursor = [], bounds[row]
            for start, end in secrets[match_bounds[row] : match_bounds[row + 1]]:
                if start >= cursor:
                    clean_parts.append(data[cursor:start])
                cursor = max(cursor, end)
            results[row] = mark.encode().join(
                [*clean_parts, data[cursor : bounds[row + 1] - 1]]
            )
        return pa.array(results, pa.string())

    def _matches(self, data: np.ndarray) -> np.ndarray:
        """Return sorted rows of (match start, rule index, match end, secret start, secret end)."""
        states = self._starts.states(data[::-1])[::-1]
        starts = np.flatnonzero((self._starts.accepts != 0)[states])
        rule_masks = self._starts.accepts[states[starts]]
        text, matches = data.tobytes(), []
        for rule_id in range(len(self._rules)):
            matches += self._leftmost(
                rule_id, text, starts[rule_masks >> rule_id & 1 == 1]
            )
        return np.array(sorted(matches), np.int64).reshape(-1, 5)

    def _leftmost(
        self, rule_id: int, text: bytes, starts: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield one rule's non-overlapping leftmost-longest matches.

        Nearly every byte of a long match may also start one, so those are skipped in one step.
        """
        rule, index = self._rules[rule_id], 0
        regex = re.compile(rule.pattern.encode())
        while index < len(starts):
            start = int(starts[index])
            end = self._extents[rule_id].longest_match(text, start)
            index = max(index + 1, starts.searchsorted(end))
            secret_span = start, end
            if "secret" in regex.groupindex:
                secret_span = regex.fullmatch(text, start, end).span("secret")
            if secret_span[1] - secret_span[0] >= rule.min_length:
                yield start, rule_id, end, *secret_span


def _flatten_with_separators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and bounds of the texts, with a separator appended to each."""
    data, bounds = ragged.to_flat_bytes(texts)
    return np.insert(data, bounds[1:], SEPARATOR), bounds + np.arange(len(bounds))
