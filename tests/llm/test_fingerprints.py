"""Test fingerprints against the exact weighted Jaccard similarity that they estimate."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from spendloom.llm.fingerprints import (
    fingerprint_documents,
    signature_similarity,
    signature_hex,
)
from tests.llm.support import corpus, edge_case_rows, random_text
from tests.support import collect_single_row, collect_sorted_rows


def test_signature_match_rate_approximates_weighted_jaccard(spark):
    pairs = [
        ("a " * 10, "a " * 3),
        ("a", "a a"),
        ("a " * 50 + "b " * 5 + "c", "a " * 5 + "b " * 50 + "c d"),
        (
            f"{random_text(60, 1)} {random_text(20, 2)}",
            f"{random_text(30, 3)} {random_text(60, 1)}",
        ),
        (random_text(40, 4), f"{random_text(40, 4)} " * 4),
        (random_text(40, 5), random_text(40, 6)),
        ("b a\tb\n", "a b b"),
    ]
    n_samples = 8192
    documents_df = corpus(spark, [text for pair in pairs for text in pair])
    signatures = dict(
        collect_sorted_rows(fingerprint_documents(documents_df, n_samples=n_samples))
    )
    for i, pair in enumerate(pairs):
        left, right = (Counter(text.split()) for text in pair)
        jaccard = (left & right).total() / (left | right).total()
        match_rate = np.mean(np.equal(signatures[2 * i], signatures[2 * i + 1]))
        assert (
            abs(match_rate - jaccard)
            <= 4 * (jaccard * (1 - jaccard) / n_samples) ** 0.5
        )


def test_fingerprints_edge_case_rows_without_python_udfs(spark):
    result_df = fingerprint_documents(corpus(spark, edge_case_rows()))
    rows = collect_sorted_rows(result_df)
    assert len(rows) == len(set(edge_case_rows()))
    assert {len(signature) for _, signature in rows} == {64}
    signatures_by_id = dict(rows)
    assert (
        signatures_by_id[1]
        == signatures_by_id[2]
        == signatures_by_id[3]
        != signatures_by_id[4]
    )
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_signature_similarity_and_hex_encoding(spark):
    df = spark.createDataFrame(
        [([1, -1, 255, 7], [1, 2, 255, 7])], "a array<int>, b array<int>"
    )
    row = collect_single_row(
        df.select(signature_similarity("a", "b"), signature_hex(F.col("a")))
    )
    assert tuple(row) == (0.75, "00000001ffffffff000000ff00000007")


def test_handles_empty_input(spark):
    assert collect_sorted_rows(fingerprint_documents(corpus(spark, []))) == []
