"""Compile regular expressions into a single minimal, array-backed DFA over bytes.

Patterns are parsed by the standard library. They may use literals, character classes, groups,
alternation, greedy quantifiers and ``(?i:...)``, which ignores case for ASCII letters.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe text delimiter.
SEPARATOR = 0xFF
MAX_PATTERNS = 63
MAX_STATES = 1 << 16
LANE_BYTES = 256

_TEXT_BYTES = frozenset(range(SEPARATOR))


@dataclass(frozen=True)
class Automaton:
    """A DFA. ``moves[state, byte]`` is the next state; ``accepts[state]`` is a pattern bitmask."""

    moves: np.ndarray
    accepts: np.ndarray
    start: int
    dead: int

    @classmethod
    def anchored(cls, pattern: str) -> "Automaton":
        """Build a forward DFA, anchored at the match start, that accepts at every possible end."""
        nfa = _NFA(backwards=False)
        return _minimise_dfa(*nfa.subsets(nfa.add_patterns([pattern])))

    @classmethod
    def of_starts(cls, patterns: Sequence[str]) -> "Automaton":
        """Build a DFA that scans backwards and accepts a pattern at the start of each match."""
        nfa = _NFA(backwards=True)
        start_state = nfa.add_patterns(patterns)
        nfa.targets[start_state].append(nfa.add(frozenset(range(256)), [start_state]))
        return _minimise_dfa(*nfa.subsets(start_state))

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that are scanned speculatively in one vectorised pass, each
        from the start state. Each lane is then rescanned from the previous lane's last state until
        the two scans converge, which takes a few bytes unless a match spans the lane boundary.
        """
        lanes = np.pad(data, (0, -len(data) % LANE_BYTES)).reshape(-1, LANE_BYTES)
        lane_states = np.empty(lanes.shape[::-1], np.int32)
        state = np.full(len(lanes), self.start, np.int32)
        for step, column in enumerate(np.ascontiguousarray(lanes.T)):
            state = lane_states[step] = self.moves.take(state << 8 | column)
        result = lane_states.T.ravel()[: len(data)]

        transitions = memoryview(self.moves.ravel())
        text = data.tobytes()
        states = memoryview(result)
        for lane_start in range(LANE_BYTES, len(text), LANE_BYTES):
            current = states[lane_start - 1]
            for pos in range(lane_start, min(lane_start + LANE_BYTES, len(text))):
                current = transitions[current << 8 | text[pos]]
                if current == states[pos]:
                    break
                states[pos] = current
        return result

    def longest_match(self, text: bytes, start: int) -> int:
        """Return the end offset of the longest match at ``start``, or ``start`` if none exists."""
        transitions = memoryview(self.moves.ravel())
        accepts = memoryview(self.accepts)
        state, end = self.start, start
        for pos in range(start, len(text)):
            state = transitions[state << 8 | text[pos]]
            if state == self.dead:
                break
            if accepts[state]:
                end = pos + 1
        return end


class _NFA:
    """An NFA. Each state consumes one byte from a set, or has epsilon transitions if it is None."""

    def __init__(self, backwards: bool):
        self._backwards = backwards
        self.reads: list[frozenset[int] | None] = []
        self.targets: list[list[int]] = []
        self._final: dict[int, int] = {}

    def add(self, byte_set: frozenset[int] | None, targets: list[int]) -> int:
        self.reads.append(byte_set)
        self.targets.append(targets)
        return len(self.reads) - 1

    def add_patterns(self, patterns: Sequence[str]) -> int:
        """Add the patterns, each with its own final state, and return their shared start state."""
        if len(patterns) > MAX_PATTERNS:
            raise ValueError(f"One automaton takes {MAX_PATTERNS} patterns at most.")
        entries = []
        for index, pattern in enumerate(patterns):
            final_state = self.add(frozenset(), [])
            self._final[final_state] = 1 << index
            parsed = syntax.parse(pattern.encode())
            entries.append(self._sequence(parsed, final_state, parsed.state.flags))
        return self.add(None, entries)

    def _sequence(self, items, next_state: int, flags: int) -> int:
        for opcode, value in items if self._backwards else reversed(items):
            next_state = self._item(opcode, value, next_state, flags)
        return next_state

    def _item(self, opcode, value, next_state: int, flags: int) -> int:
        if opcode is syntax.SUBPATTERN:
            _, add_flags, del_flags, items = value
            return self._sequence(items, next_state, (flags | add_flags) & ~del_flags)
        if opcode is syntax.BRANCH:
            return self.add(
                None, [self._sequence(items, next_state, flags) for items in value[1]]
            )
        if opcode is not syntax.MAX_REPEAT:
            return self.add(_get_matching_bytes(opcode, value, flags), [next_state])
        min_repeats, max_repeats, items = value
        if max_repeats is syntax.MAXREPEAT:
            entry = self.add(None, [next_state])
            self.targets[entry].append(self._sequence(items, entry, flags))
        else:
            entry = next_state
            for _ in range(max_repeats - min_repeats):
                entry = self.add(
                    None, [self._sequence(items, entry, flags), next_state]
                )
        for _ in range(min_repeats):
            entry = self._sequence(items, entry, flags)
        return entry

    def _closure(self, states: list[int]) -> frozenset[int]:
        """Return the byte-consuming and final states in the epsilon closure of ``states``."""
        seen, stack = set(), list(states)
        while stack:
            state = stack.pop()
            if state not in seen and self.reads[state] is None:
                stack += self.targets[state]
            seen.add(state)
        return frozenset(state for state in seen if self.reads[state] is not None)

    def subsets(self, start_state: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Convert the NFA to a DFA by subset construction over byte equivalence classes.

        Returns the transitions by class, each subset's accept bitmask, and each byte's class.
        Subset 0 is the start state and subset 1 is the empty (dead) state.
        """
        mask = np.array(
            [[byte in (allowed or ()) for allowed in self.reads] for byte in range(256)]
        )
        classes, byte_to_class = np.unique(mask, axis=0, return_inverse=True)
        states_by_class = [frozenset(np.flatnonzero(row).tolist()) for row in classes]
        successors = [self._closure(targets) for targets in self.targets]

        subsets = [self._closure([start_state]), frozenset()]
        subset_ids = {subset: index for index, subset in enumerate(subsets)}
        transitions = []
        for subset in subsets:
            for states in states_by_class:
                next_subset = frozenset().union(
                    *(successors[state] for state in subset & states)
                )
                transitions.append(subset_ids.setdefault(next_subset, len(subsets)))
                if transitions[-1] == len(subsets):
                    subsets.append(next_subset)
            if len(subsets) > MAX_STATES:
                raise ValueError(
                    "Too many states: replace counted repeats by a minimum length."
                )
        accepts = [
            sum(self._final.get(state, 0) for state in subset) for subset in subsets
        ]
        return (
            np.reshape(transitions, (len(subsets), -1)),
            np.array(accepts),
            byte_to_class,
        )


def _get_matching_bytes(opcode, value, flags: int) -> frozenset[int]:
    if opcode is syntax.ANY:
        return _TEXT_BYTES if flags & re.DOTALL else _TEXT_BYTES - {ord("\n")}
    if opcode is syntax.NOT_LITERAL:
        return _TEXT_BYTES - _get_matching_bytes(syntax.LITERAL, value, flags)
    if opcode is syntax.IN:
        negated = value[0][0] is syntax.NEGATE
        members = frozenset().union(
            *(_get_matching_bytes(*item, flags) for item in value[negated:])
        )
        return _TEXT_BYTES - members if negated else members
    if opcode not in (syntax.LITERAL, syntax.RANGE):
        raise ValueError(f"Patterns can't use {opcode}.")
    low, high = value if opcode is syntax.RANGE else (value, value)
    chars = bytes(range(low, high + 1))
    return _TEXT_BYTES & set(
        chars + chars.swapcase() if flags & re.IGNORECASE else chars
    )


def _minimise_dfa(
    transitions: np.ndarray, accepts: np.ndarray, byte_to_class: np.ndarray
) -> Automaton:
    """Minimise a DFA with Moore's algorithm, refining the state partition until it is stable."""
    _, representatives, block = np.unique(
        accepts, return_index=True, return_inverse=True
    )
    n_blocks = 0
    while len(representatives) > n_blocks:
        n_blocks = len(representatives)
        signatures = np.column_stack([block, block[transitions]])
        _, representatives, block = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
    by_byte = np.ascontiguousarray(
        block[transitions[representatives]][:, byte_to_class], np.int32
    )
    return Automaton(
        by_byte, accepts[representatives], start=int(block[0]), dead=int(block[1])
    )
