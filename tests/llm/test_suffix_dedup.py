"""Tests for suffix sorting and substring deduplication against a brute-force window count."""

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from spendloom.llm import queries, suffix_runs
from spendloom.llm.suffix_dedup import remove_repeats
from spendloom.llm.suffix_sample import SuffixSample
from tests.llm.support import corpus, edge_case_rows, random_text
from tests.support import collect_sorted_rows, read_stored_rows


def reference_suffix_dedup(texts, length):
    """Yield the byte size, removed spans and retained bytes of each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        t[n : n + length] for t in texts for n in range(len(t) - length + 1)
    )
    for text in texts:
        mask = bytearray(len(text))
        for n in range(len(text) - length + 1):
            if counts[text[n : n + length]] > 1:
                mask[n : n + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        yield len(text), spans, bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )


def assert_matches_reference(result, rows, length):
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in result.collect()
    ]
    expected = reference_suffix_dedup([row[1] for row in rows], length)
    assert Counter(actual) == Counter(
        (row[0], *rest) for row, rest in zip(rows, expected)
    )


def test_merged_front_coded_runs_are_sorted_with_correct_lcps():
    rng = random.Random(1)
    for n_runs in [1, 2, 3, 5, 8, 13] * 10:
        records = [
            (n, bytes(rng.choices(b"\0\0\0a\xff", k=rng.randint(0, 20))))
            for n in range(n_runs)
        ]
        records += [
            (rng.randrange(n_runs), rng.choice(records)[1][: rng.randint(0, 20)])
            for _ in range(40)
        ]
        buckets, suffixes = zip(*sorted(records))
        runs = suffix_runs.encode_runs(
            pa.record_batch({"suffix": suffixes}), np.array(buckets)
        )
        front_coded, offsets = suffix_runs.decode_runs(runs["run"])
        assert suffix_runs.restore_suffixes(front_coded)["suffix"].to_pylist() == list(
            suffixes
        )

        order, lcps = suffix_runs.merge_runs(
            *suffix_runs.get_lcps_and_tails(front_coded), offsets.tolist()
        )
        assert sorted(order) == list(range(len(suffixes)))
        assert [suffixes[n] for n in order] == sorted(suffixes)
        assert lcps == [
            0,
            *(len(commonprefix(pair)) for pair in pairwise(sorted(suffixes))),
        ]


@pytest.mark.parametrize(
    "length, key_length", [(1, 1), (16, 2), (18, 9), (20, 20), (24, 3)]
)
def test_finds_all_repeats_for_any_key_length(length, key_length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", k=size)) for size in (0, 15, 24, 300, 70_000)
    ] + ["abc" * 50]
    ids = range(len(texts))
    batch = pa.record_batch(
        {"id": ids, "mark": ids, "start": [0] * len(texts), "text": texts}
    )
    sample = SuffixSample(length, key_length, n_slots=1)
    runs = sample.sort_texts([batch[:4], batch[4:]], np.zeros(0, int), 1)
    masks = [bytearray(len(text)) for text in texts]
    for span in sample.repeats(pa.Table.from_batches(runs)).to_pylist():
        masks[span["id"]][span["start"] : span["end"]] = b"x" * (
            span["end"] - span["start"]
        )
    actual = [
        tuple(match.span() for match in re.finditer(b"x+", mask)) for mask in masks
    ]
    assert actual == [spans for _, spans, _ in reference_suffix_dedup(texts, length)]


def test_handles_edge_case_rows_and_min_length_boundary(spark):
    passage = random_text(60, "passage").replace("é", "e")
    rows = edge_case_rows() + [
        (20, f"<{passage[:200]}>"),
        (21, f"({passage[:200]})"),
        (22, f"<{passage[210:409]}>{passage[210:409]}"),
        (23, "y" * 200),
        (24, "z" * 201),
        (25, "é" + random_text(40, "cut")),
        (26, "ũ" + random_text(40, "cut")),
    ]
    assert_matches_reference(remove_repeats(corpus(spark, rows)), rows, 200)


def test_matches_reference_with_skewed_keys_and_multiple_shuffles(spark):
    rng = random.Random(3)
    footer = random_text(4, "footer")

    def make_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 40)))

    rows = list(
        enumerate(
            [make_noise() + footer + make_noise() for _ in range(300)]
            + [random_text(30, "hot")] * 150
        )
    )
    assert_matches_reference(
        remove_repeats(corpus(spark, rows), 48, bucket_records=200, fan_out=3), rows, 48
    )


def test_handles_empty_input(spark):
    assert collect_sorted_rows(remove_repeats(corpus(spark, []))) == []


def test_query_matches_reference_on_sample_data(spark, sample_dir, as_on_a_cluster):
    rows = read_stored_rows(sample_dir, "documents")
    expected = [
        (
            row["doc_id"],
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for row, (size, spans, retained) in zip(
            rows, reference_suffix_dedup([r["text"] for r in rows], 200)
        )
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, sample_dir)) == sorted(
        expected
    )
