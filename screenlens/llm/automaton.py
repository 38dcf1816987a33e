"""Compile regular expressions to minimal byte-level deterministic finite automata (DFAs), with vectorised matching."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_
from typing import NamedTuple

import numpy as np

from screenlens.llm.patterns import Alternation, Node, Repeat, parse_pattern

# This byte never occurs in UTF-8 and no pattern matches it, so it can delimit texts in a shared buffer.
TEXT_SEPARATOR = 0xFF

_MAX_STATES = 50_000
_MAX_PATTERNS = 64
_LANE_BYTES = 512


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0.

    ``transitions[state, byte]`` is the next state. Bit ``i`` of ``accepts[state]`` is set if it accepts pattern ``i``.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    def states_along(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte.

        The input is split into lanes that run speculatively in lockstep, each from the start state. A sequential pass
        then corrects the start of each lane until the true and speculative states agree, usually within a few bytes.
        """
        padded = np.concatenate(
            [data, np.full(-len(data) % _LANE_BYTES, TEXT_SEPARATOR, np.uint8)]
        )
        bytes_by_step = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)
        speculative_states = np.empty(bytes_by_step.shape, np.uint16)
        table = self.transitions.ravel()
        lane_states = np.zeros(bytes_by_step.shape[1], np.uint16)
        for step, step_bytes in enumerate(bytes_by_step):
            speculative_states[step] = lane_states = table[
                (lane_states.astype(np.intp) << 8) | step_bytes
            ]

        states = np.ascontiguousarray(speculative_states.T).ravel()
        state_view = memoryview(states)
        data_view = memoryview(padded)
        table_view = memoryview(table)
        for pos in range(_LANE_BYTES, len(data), _LANE_BYTES):
            while (
                pos < len(data)
                and (state := table_view[state_view[pos - 1] << 8 | data_view[pos]])
                != state_view[pos]
            ):
                state_view[pos] = state
                pos += 1
        return states[: len(data)]

    def longest_match(self, data: bytes, start: int) -> int:
        """Return the end offset of the longest match at ``start``, or ``start`` if there is none.

        ``data`` must end with ``TEXT_SEPARATOR``.
        """
        transitions, accepts = self._as_lists
        dead_state = transitions[0][TEXT_SEPARATOR]
        state = 0
        end = start
        while (state := transitions[state][data[start]]) != dead_state:
            start += 1
            if accepts[state]:
                end = start
        return end

    @cached_property
    def _as_lists(self) -> tuple[list, list]:
        return self.transitions.tolist(), self.accepts.tolist()


def compile_anchored(pattern: str) -> Automaton:
    """Compile an anchored DFA that accepts exactly the strings matching the pattern."""
    return _minimise(
        _determinise(_GlushkovNfa([pattern], backwards=False), anywhere=False)
    )


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a single DFA that scans text in reverse and accepts pattern ``i`` wherever a match of it starts."""
    if len(patterns) > _MAX_PATTERNS:
        raise ValueError(f"One automaton holds {_MAX_PATTERNS} patterns at most.")
    return _minimise(
        _determinise(_GlushkovNfa(patterns, backwards=True), anywhere=True)
    )


class _Fragment(NamedTuple):
    """An NFA fragment: whether it matches the empty string, and bitsets of its first and last positions."""

    optional: bool = True
    first: int = 0
    last: int = 0


class _GlushkovNfa:
    """A Glushkov NFA, with start state 0 and one state for each byte set in the patterns."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        self._backwards = backwards
        self.follow = [0]
        self.entered_by = [0] * 256
        self.finals = []
        for pattern in patterns:
            fragment = self._node(parse_pattern(pattern))
            self.follow[0] |= fragment.first
            self.finals.append(fragment.last)

    def _sequence(self, nodes: list[Node]) -> _Fragment:
        fragments = [self._node(node) for node in nodes]
        return reduce(
            self._joined,
            reversed(fragments) if self._backwards else fragments,
            _Fragment(),
        )

    def _node(self, node: Node) -> _Fragment:
        if isinstance(node, Alternation):
            alternatives = [self._sequence(sequence) for sequence in node.sequences]
            return _Fragment(*(reduce(or_, values) for values in zip(*alternatives)))
        if isinstance(node, Repeat):
            body, min_count, max_count = node
            copies = [
                self._node(body)
                for _ in range(max(min_count, 1) if max_count is None else max_count)
            ]
            if max_count is None:
                self._joined(copies[-1], copies[-1])
            copies[min_count:] = [
                copy._replace(optional=True) for copy in copies[min_count:]
            ]
            return reduce(self._joined, copies, _Fragment())
        position_bit = 1 << len(self.follow)
        self.follow.append(0)
        for byte in node - {TEXT_SEPARATOR}:
            self.entered_by[byte] |= position_bit
        return _Fragment(False, position_bit, position_bit)

    def _joined(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in _iter_set_bits(left.last):
            self.follow[position] |= right.first
        first = left.first | (right.first if left.optional else 0)
        last = right.last | (left.last if right.optional else 0)
        return _Fragment(left.optional and right.optional, first, last)


def _determinise(nfa: _GlushkovNfa, anywhere: bool) -> Automaton:
    """Build a DFA by subset construction. ``anywhere`` keeps the start state in every subset for unanchored search."""
    byte_classes = list(dict.fromkeys(nfa.entered_by))
    subsets, state_ids, rows = [1], {1: 0}, []
    for subset in subsets:
        reachable = reduce(
            or_, (nfa.follow[position] for position in _iter_set_bits(subset)), 0
        )
        targets = [reachable & state_mask | anywhere for state_mask in byte_classes]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        if len(subsets) > _MAX_STATES:
            raise ValueError(
                f"The patterns need over {_MAX_STATES} states. Use + in place of counted repeats."
            )
        rows.append([state_ids[target] for target in targets])
    accepts = [
        sum(bool(subset & final_mask) << i for i, final_mask in enumerate(nfa.finals))
        for subset in subsets
    ]
    columns = [byte_classes.index(state_mask) for state_mask in nfa.entered_by]
    return Automaton(
        np.array(rows, np.uint16)[:, columns], np.array(accepts, np.uint64)
    )


def _minimise(automaton: Automaton) -> Automaton:
    """Minimise a DFA with Moore's algorithm: refine groups of states until each holds only equivalent states."""
    groups = _factorise_rows(automaton.accepts[:, None])
    while (
        refined := _factorise_rows(
            np.column_stack([groups, groups[automaton.transitions]])
        )
    ).max() > groups.max():
        groups = refined
    _, representatives = np.unique(groups, return_index=True)
    return Automaton(
        np.ascontiguousarray(groups[automaton.transitions[representatives]]),
        automaton.accepts[representatives],
    )


def _factorise_rows(rows: np.ndarray) -> np.ndarray:
    """Assign each distinct row an id in order of first appearance, so the start state stays 0."""
    row_ids = {}
    return np.array(
        [row_ids.setdefault(row.tobytes(), len(row_ids)) for row in rows], np.uint16
    )


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1
