"""Compile multiple regular expressions into a single minimal byte-level DFA.

Patterns may use ASCII literals, classes, ``.``, escapes like ``\\d \\s \\w \\n \\xHH``, groups,
``|``, ``* + ? {m,n}`` and a leading ``(?i)``. Every byte of a non-ASCII character matches ``.``
and negated classes. Anchors, backreferences, lookaround and lazy quantifiers are rejected.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

from spendloom.llm.arrays import TEXT_TERMINATOR

_TOKEN = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x[0-9A-Fa-f]{2}|\\.|\(\?:|\{\d+(?:,\d*)?\}|.",
    re.DOTALL,
)
_ATOM = re.compile(r"\[.+\]|\\x..|\\[dDsSwWtnrfv\W_]|[^\\^$*+?{\[]", re.DOTALL)
_REPEAT = re.compile(r"\{(\d+)(,?)(\d*)\}")
_QUANTIFIER_SHORTHANDS = {"*": "{0,}", "+": "{1,}", "?": "{0,1}"}

# Bytes per lane. The input is split into lanes for a vectorised scan.
_LANE = 255


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA. State 0 is the start state, and equivalent bytes share a class."""

    byte_class: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray  # Indexed by [state, pattern].

    def states(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte of ``data``.

        All lanes are first scanned speculatively from the start state. Each is then rescanned from
        its actual initial state until it converges with the recorded states, usually in a few bytes.
        """
        n_lanes = -(-len(data) // _LANE)
        padded = data.ljust(n_lanes * _LANE).translate(self.byte_class.tobytes())
        classes = np.frombuffer(padded, np.uint8)
        states = np.empty((_LANE, n_lanes), np.int32)
        state = np.zeros(n_lanes, np.int32)
        n_classes = self.transitions.shape[1]
        for step, column in enumerate(classes.reshape(n_lanes, _LANE).T):
            state = states[step] = self.transitions.take(state * n_classes + column)
        states = states.T.ravel()[: len(data)]

        frontier = np.arange(_LANE, len(data), _LANE)
        while len(frontier):
            state = self.transitions[states[frontier - 1], classes[frontier]]
            changed = state != states[frontier]
            states[frontier] = state
            frontier = frontier[changed & (frontier + 1 < len(data))] + 1
        return states


def compile_patterns(patterns: Sequence[str], find_starts: bool = False) -> Automaton:
    """Compile the patterns into one DFA that reports which of them fully match a text.

    With ``find_starts``, the DFA expects reversed input instead and accepts at every byte where a
    match starts. In this mode ``TEXT_TERMINATOR`` resets it to the start state.
    """
    nfa = _GlushkovNfa(backwards=find_starts)
    fragments = [nfa.parse(pattern) for pattern in patterns]
    if any(fragment.optional for fragment in fragments):
        raise ValueError("a pattern matches the empty text")
    return _minimise_dfa(_subset_construction(nfa, fragments, restart=find_starts))


class _Fragment(NamedTuple):
    """A subexpression's first and last position sets, and whether it matches the empty string."""

    first: frozenset = frozenset()
    last: frozenset = frozenset()
    optional: bool = True


class _GlushkovNfa:
    """A Glushkov NFA, with one state per character position in the patterns."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.matches: list[list[bool]] = []
        self.follows: list[set[int]] = []

    def parse(self, pattern: str) -> _Fragment:
        self.flags = re.compile(pattern.encode("ascii")).flags
        self.tokens, self.at = [*_TOKEN.findall(pattern.removeprefix("(?i)")), ")"], 0
        return self._choice()

    def _choice(self) -> _Fragment:
        alternatives = [_Fragment()]
        while (token := self.tokens[self.at]) != ")":
            if token == "|":
                alternatives.append(_Fragment())
                self.at += 1
            else:
                alternatives[-1] = self._chain(alternatives[-1], self._repeat())
        self.at += 1
        first_sets, last_sets, optional_flags = zip(*alternatives)
        return _Fragment(
            frozenset().union(*first_sets),
            frozenset().union(*last_sets),
            any(optional_flags),
        )

    def _repeat(self) -> _Fragment:
        start = self.at
        copies = [self._atom()]
        token = self.tokens[self.at]
        if not (bounds := _REPEAT.fullmatch(_QUANTIFIER_SHORTHANDS.get(token, token))):
            return copies[0]
        min_repeats = int(bounds[1])
        unbounded = bounds[2] and not bounds[3]
        n_copies = max(min_repeats, 1) if unbounded else int(bounds[3] or min_repeats)
        while len(copies) < n_copies:
            self.at = start
            copies.append(self._atom())
        self.at += 1
        if unbounded:
            self._link(copies[-1], copies[-1])
        optional_copies = [
            copy._replace(optional=True) for copy in copies[min_repeats:n_copies]
        ]
        return reduce(self._chain, copies[:min_repeats] + optional_copies, _Fragment())

    def _atom(self) -> _Fragment:
        token = self.tokens[self.at]
        self.at += 1
        if token in ("(", "(?:"):
            return self._choice()
        if not _ATOM.fullmatch(token):
            raise ValueError(f"{token!r} is not supported at this place in a pattern")
        matcher = re.compile(token.encode(), self.flags)
        self.matches.append(
            [
                b != TEXT_TERMINATOR and bool(matcher.match(bytes([b])))
                for b in range(256)
            ]
        )
        self.follows.append(set())
        positions = frozenset([len(self.follows) - 1])
        return _Fragment(positions, positions, False)

    def _link(self, before: _Fragment, after: _Fragment) -> None:
        for position in before.last:
            self.follows[position] |= after.first

    def _chain(self, left: _Fragment, right: _Fragment) -> _Fragment:
        before, after = (right, left) if self.backwards else (left, right)
        self._link(before, after)
        return _Fragment(
            before.first | after.first if before.optional else before.first,
            before.last | after.last if after.optional else after.last,
            before.optional and after.optional,
        )


def _subset_construction(
    nfa: _GlushkovNfa, fragments: Sequence[_Fragment], restart: bool
) -> Automaton:
    matches_by_byte = np.array(nfa.matches, bool).reshape(-1, 256).T
    classes, byte_class = np.unique(matches_by_byte, axis=0, return_inverse=True)
    positions_by_class = [frozenset(np.flatnonzero(row).tolist()) for row in classes]
    start_positions = frozenset().union(*(fragment.first for fragment in fragments))

    # Each DFA state is the set of NFA positions matched by the last byte; None is the start state.
    subsets = [None]
    state_ids = {None: 0}
    transitions = []
    for subset in subsets:
        reachable = (
            start_positions if restart or subset is None else frozenset()
        ).union(*(nfa.follows[position] for position in subset or ()))
        for target in (reachable & positions for positions in positions_by_class):
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
            transitions.append(state_ids[target])
    accepts = [
        [not f.last.isdisjoint(subset or ()) for f in fragments] for subset in subsets
    ]
    table = np.array(transitions, np.int32).reshape(len(subsets), -1)
    return Automaton(
        byte_class.ravel().astype(np.uint8), table, np.array(accepts, bool)
    )


def _minimise_dfa(automaton: Automaton) -> Automaton:
    """Merge equivalent DFA states using Moore's partition refinement algorithm."""
    signatures, n_blocks = automaton.accepts, 0
    while True:
        _, representatives, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        blocks = blocks.ravel()
        if len(representatives) == n_blocks:
            break
        signatures = np.column_stack([blocks, blocks[automaton.transitions]])
        n_blocks = len(representatives)
    retained_states = np.sort(representatives)
    new_state_ids = np.searchsorted(retained_states, representatives)[blocks].astype(
        np.int32
    )
    transitions = new_state_ids[automaton.transitions[retained_states]]
    return Automaton(
        automaton.byte_class, transitions, automaton.accepts[retained_states]
    )
