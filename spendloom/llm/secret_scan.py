"""Credential detection with a single automaton for all rules.

A backward automaton scans each text once and marks the start of every match of any rule. A forward
automaton then runs from only those few positions to find where each match ends.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendloom.llm.arrays import (
    TEXT_TERMINATOR,
    concat_text_bytes,
    to_list_array,
    split_batches,
)
from spendloom.llm.automaton import compile_patterns
from spendloom.llm.corpus import document_id, document_text, configure_arrow_batch_size


class SecretRule(NamedTuple):
    """A detection rule. A ``pattern`` match must also fully match ``confirm``, if that is set."""

    kind: str
    pattern: str
    confirm: str | None = None


def _min_length_rule(
    kind: str, prefix: str, char_class: str, min_length: int
) -> SecretRule:
    """Build a rule that checks length after the scan, as counted repetition multiplies states."""
    return SecretRule(
        kind, f"{prefix}{char_class}+", f"{prefix}{char_class}{{{min_length},}}"
    )


_ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_URL_SAFE_CHARS = "[A-Za-z0-9_-]"

# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    _min_length_rule("assign", _ASSIGNMENT_PATTERN, "[A-Za-z0-9+/_.=-]", 12),
    _min_length_rule("access", "AKIA", "[A-Z0-9]", 14),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Documented formats of widely used tokens and keys.
TOKEN_RULES = (
    _min_length_rule("github", "gh[opsru]_", "[A-Za-z0-9]", 30),
    _min_length_rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    _min_length_rule("google", "AIza", _URL_SAFE_CHARS, 35),
    _min_length_rule("stripe", "[rs]k_(live|test)_", "[A-Za-z0-9]", 16),
    _min_length_rule("bearer", r"Bearer\x20", "[A-Za-z0-9+/_.=-]", 20),
    SecretRule(
        "jwt", rf"eyJ{_URL_SAFE_CHARS}+\.eyJ{_URL_SAFE_CHARS}+\.{_URL_SAFE_CHARS}+"
    ),
    SecretRule("private_key", "-----BEGIN ([A-Z]+ )?PRIVATE KEY-----"),
    SecretRule("url_password", r"://[A-Za-z0-9_.-]+:[^\s:/@]+@"),
)

_MAX_BATCH_BYTES = 1 << 20


def scan_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + TOKEN_RULES
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of ``kind, start, end``, without a shuffle.

    For each rule, find the non-overlapping leftmost-longest matches, then drop those that fail its
    ``confirm`` pattern. Spans of different rules may overlap. Offsets are in code points with an
    exclusive end, and spans are sorted by start, then by rule order. A null or empty text has no
    spans.
    """
    configure_arrow_batch_size(documents.sparkSession)
    scanner = _SecretScanner(rules)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _MAX_BATCH_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "spans": scanner(batch["text"])}
            )

    return documents.select(document_id(), document_text()).mapInArrow(
        scan_batches,
        "doc_id long, spans array<struct<kind: string, start: long, end: long>>",
    )


class _SecretScanner:
    """Compiled rules, callable on a column of texts to produce a column of spans."""

    def __init__(self, rules: Sequence[SecretRule]):
        if not rules:
            raise ValueError("give at least one rule")
        patterns = [rule.pattern for rule in rules]
        self.kinds = pa.array([rule.kind for rule in rules])
        self.backward = compile_patterns(patterns, find_starts=True)

        forward = compile_patterns(
            patterns + [rule.confirm or rule.pattern for rule in rules]
        )
        self_loops = forward.transitions == np.arange(len(forward.transitions))[:, None]
        self.hopeless = (self_loops.all(axis=1) & ~forward.accepts.any(axis=1)).tolist()
        self.byte_class = forward.byte_class.tolist()
        self.transitions = forward.transitions.tolist()
        self.accepts = forward.accepts.tolist()

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = concat_text_bytes(texts, bytes([TEXT_TERMINATOR]))
        rule_ids, starts, ends = (
            np.array(list(self._matches(data)), np.int64).reshape(-1, 3).T
        )

        continuation_bytes = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 2)
        byte_pos = np.stack(
            [offsets[np.searchsorted(offsets, starts, "right") - 1], starts, ends]
        )
        text_starts, char_starts, char_ends = byte_pos - np.searchsorted(
            continuation_bytes, byte_pos
        )
        fields = [
            self.kinds.take(rule_ids),
            pa.array(char_starts - text_starts),
            pa.array(char_ends - text_starts),
        ]
        spans = pa.StructArray.from_arrays(fields, ["kind", "start", "end"])
        return to_list_array(spans, np.searchsorted(starts, offsets))

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        states = self.backward.states(data[::-1])[::-1]
        starts = np.flatnonzero(self.backward.accepts.any(axis=1).take(states))
        start_indices, rule_ids = np.nonzero(self.backward.accepts[states[starts]])
        last_match_end = [0] * len(self.kinds)
        for start, rule_id in zip(starts[start_indices].tolist(), rule_ids.tolist()):
            if start >= last_match_end[rule_id]:
                last_match_end[rule_id], state = self._longest(data, start, rule_id)
                if self.accepts[state][len(last_match_end) + rule_id]:
                    yield rule_id, start, last_match_end[rule_id]

    def _longest(self, data: bytes, pos: int, rule_id: int) -> tuple[int, int]:
        """Return the end offset and state of a rule's longest match from a known match start."""
        state, longest_match = 0, (pos, 0)
        while not self.hopeless[state]:
            state = self.transitions[state][self.byte_class[data[pos]]]
            pos += 1
            if self.accepts[state][rule_id]:
                longest_match = pos, state
        return longest_match
