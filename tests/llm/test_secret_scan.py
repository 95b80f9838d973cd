"""Tests for the secret-scanning DFA against Python's ``re`` module. All credentials are fake."""

import hashlib
import itertools
import random
import re

import pytest

from spendloom.llm import queries
from spendloom.llm.automaton import compile_patterns
from spendloom.llm.secret_scan import BASE_RULES, scan_secrets
from tests.llm.support import corpus, edge_case_rows
from tests.support import collect_sorted_rows, read_stored_rows

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_by_id(df):
    return {row.doc_id: [tuple(span) for span in row.spans] for row in df.collect()}


def test_dfa_accepts_same_strings_as_regex():
    patterns = ["a(b|c)*a", "(?i)A{2,3}b?", "[^a]{2,}", "(?:ab|)c+", r"\x61.c|b{2}"]
    forward_dfa = compile_patterns(patterns)
    reverse_dfa = compile_patterns(patterns, find_starts=True)
    for text in map("".join, itertools.product("abc", repeat=5)):
        accepted = forward_dfa.accepts[forward_dfa.states(text.encode())].tolist()
        assert accepted == [
            [bool(re.fullmatch(p, text[: n + 1])) for p in patterns] for n in range(5)
        ]
        match_starts = reverse_dfa.accepts[reverse_dfa.states(text.encode()[::-1])][
            ::-1
        ].tolist()
        assert match_starts == [
            [bool(re.match(p, text[n:])) for p in patterns] for n in range(5)
        ]


def test_equivalent_states_are_merged():
    # Four live states plus one dead state.
    assert len(compile_patterns(["(a|b)*abb"]).transitions) == 5
    assert len(compile_patterns(["(a*b*)*a(bb|bb)"]).transitions) == 5


@pytest.mark.parametrize(
    "pattern", ["^a", r"a\b", r"(a)\1", "a+?", "(?=a)a", "a*", "é"]
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern])


def test_scan_matches_reference_regexes_on_random_texts(spark):
    rng = random.Random(3)
    parts = [
        "token",
        "SeCret",
        "api_key",
        "apikey",
        "passwd",
        "=",
        ":",
        " ",
        "'",
        '"',
        "AKIA",
        "é",
    ]
    parts += ["ABCDEFG", "0123456", "abcdef01", "x", "😀", "\n", " " * 600, "0" * 300]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 80))) for _ in range(600)]
    # The first match consumes the second key as its too-short value, so the long value never matches.
    texts.append("token=secret = madeupmadeupmadeup")
    actual = spans_by_id(scan_secrets(corpus(spark, texts), BASE_RULES))
    assert actual == {n: reference_spans(text) for n, text in enumerate(texts)}
    assert actual[600] == []
    assert {s[0] for spans in actual.values() for s in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_known_token_formats(spark):
    texts = {
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "made-up-" * 3,
        "google": "AIza" + "x" * 35,
        "stripe": "sk_test_" + "x" * 24,
        "bearer": "Bearer " + "x" * 20,
        "jwt": "eyJx.eyJy.z",
        "private_key": "-----BEGIN RSA " + "PRIVATE KEY-----",
        "url_password": "://user:madeup@",
    }
    actual = spans_by_id(
        scan_secrets(corpus(spark, [f"é {t} ghp_short" for t in texts.values()]))
    )
    assert actual == {
        n: [(kind, 2, 2 + len(t))] for n, (kind, t) in enumerate(texts.items())
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = edge_case_rows() + [(10, "é" * 2_000_000 + "f" * 16, None)]
    actual = scan_secrets(corpus(spark, rows)).collect()
    assert len(actual) == len(rows)
    assert [tuple(span) for row in actual for span in row.spans] == [
        ("hex", 2_000_000, 2_000_016)
    ]
    assert collect_sorted_rows(scan_secrets(corpus(spark, []))) == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    expected = []
    for row in read_stored_rows(sample_dir, "documents"):
        spans = reference_spans(row["text"])
        counts = [sum(span[0] == rule[0] for span in spans) for rule in REFERENCE_RULES]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (row["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert collect_sorted_rows(
        queries.secret_spans(spark, sample_dir).drop("spans")
    ) == sorted(expected)
