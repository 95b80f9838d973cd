"""Tests for the string kernel and toxicity classifier. All insults and obfuscations are synthetic."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from spendloom.llm import queries
from spendloom.llm.sentences import tokenize_words
from spendloom.llm.string_kernel import DECAY, MAX_GAPS, ORDER, KernelSvm, kernel_matrix
from spendloom.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    corpus,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, read_stored_rows

INSULTS = ["numbskull", "dimwit", "buffoon"]


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)

    def make_text(n):
        insults = rng.choices(INSULTS, k=2) if n % 4 == 0 else ["", ""]
        return ". ".join(
            f"{random_text(5, f'{n} {i}')} {word}"
            for i, word in enumerate([*insults, ""])
        )

    documents = corpus(
        spark, [(n, make_text(n)) for n in range(100, 400)] + edge_case_rows()[:10]
    )
    label_rows = [(n, int(n % 4 == 0)) for n in range(100, 400)]
    label_rows += [
        (1, 1),
        (2, 0),
        (4, None),
        (5, 0),
        (5, 0),
        (6, 0),
        (None, 1),
        (999, 1),
    ]
    return train_toxicity(documents, labels(spark, label_rows))


def reference_cosine_kernel(left, right):
    def extract_features(word):
        padded, features = f"#{word}#", Counter()
        for indices in combinations(range(len(padded)), ORDER):
            if (gaps := indices[-1] - indices[0] + 1 - ORDER) <= MAX_GAPS:
                features["".join(padded[i] for i in indices)] += DECAY**gaps
        return features

    a = extract_features(left)
    b = extract_features(right)
    return (
        sum(a[key] * b[key] for key in a)
        / math.hypot(*a.values())
        / math.hypot(*b.values())
    )


def test_kernel_counts_gapped_subsequences():
    words = ["a", "aaaa", "dimwit", "dixmwit", "dimmwitt", "naïve", "日本語", "banana"]
    expected = np.array([[reference_cosine_kernel(a, b) for b in words] for a in words])
    assert kernel_matrix(pa.array(words), pa.array(words)) == pytest.approx(
        expected, abs=1e-5
    )
    coefficients = np.linspace(-1, 2, len(words))
    svm = KernelSvm.of_landmarks(pa.array(words), coefficients, 0.5)
    assert svm.margins(pa.array(words)) == pytest.approx(
        expected @ coefficients + 0.5, abs=1e-5
    )


def test_tokenizer_normalizes_obfuscated_words():
    texts = ["F.o-O…l! a b cd", "", "f o o l x", "y z", "x" + "é" * 40]
    words, offsets = tokenize_words(pa.array(texts))
    assert [words[start:end].to_pylist() for start, end in pairwise(offsets)] == [
        ["fool", "a", "b", "cd"],
        [],
        ["foolx"],
        ["y", "z"],
        ["x" + "é" * 15, "é" * 16, "é" * 9],
    ]


def test_detects_obfuscated_insults_at_any_position(spark, model):
    obfuscations = [
        "DIMWIT",
        "d.i.m.w.i.t",
        "b u f f o o n",
        "numbxskull",
        "buffooon",
        "numskull",
    ]
    texts = [
        f"{random_text(9, word)} {word} {random_text(9, 1)} {word}"
        for word in obfuscations
    ]
    texts += [f"{random_text(20_000, 2)} dimwit buffoon"]
    scores = dict(
        collect_sorted_rows(
            score_toxicity(corpus(spark, [*texts, random_text(500, 3)]), model)
        )
    )
    assert [scores[n] >= TOXICITY_THRESHOLD for n in sorted(scores)] == [True] * len(
        texts
    ) + [False]


def test_edge_case_rows_are_scored_and_retained(spark, model):
    documents = corpus(
        spark, edge_case_rows() + [(6, "dimwit dimwit"), (None, "buffoon, numbskull")]
    )
    scores = collect_sorted_rows(score_toxicity(documents, model))
    assert len(scores) == len(edge_case_rows()) + 2 and all(
        0 <= score <= 1 for _, score in scores
    )
    filtered_df = drop_toxic(documents, model)
    assert filtered_df.dtypes == documents.dtypes
    assert Counter(
        collect_sorted_rows(filtered_df, "doc_id", "text", "source")
    ) == Counter(edge_case_rows())
    assert collect_sorted_rows(score_toxicity(corpus(spark, []), model)) == []


def test_model_trained_without_labels_predicts_non_toxic(spark):
    documents = corpus(spark, ["dimwit", None])
    (_, insult_score), (_, null_text_score) = collect_sorted_rows(
        score_toxicity(documents, train_toxicity(documents, labels(spark, [])))
    )
    assert insult_score == null_text_score < 0.1


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(sample_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] >= 1.5 * confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )
