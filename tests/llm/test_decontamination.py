"""Test decontamination and greedy string tiling against a brute-force reference."""

import random
import re

from spendloom.llm import queries
from spendloom.llm.decontamination import drop_contaminated, find_contamination
from spendloom.llm.tiling import greedy_string_tiling
from tests.llm.support import (
    corpus,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, read_stored_rows


def reference_greedy_tiling(item, document, min_match):
    item = [*item, "end"]
    document = [*document, "END"]
    tiles = []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(document)):
                length = 0
                while item[i + length] == document[j + length]:
                    length += 1
                best = (i, j, length) if length > best[2] else best
        i, j, length = best
        if length < min_match:
            return tiles
        tiles.append(best)
        item[i : i + length], document[j : j + length] = ["end"] * length, [
            "END"
        ] * length


def benchmark(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "item_id long, text string")
    )


def test_tiling_matches_reference_implementation():
    rng = random.Random(1)
    for _ in range(500):
        item, document = (
            rng.choices(range(rng.randint(1, 3)), k=rng.randint(0, 30)) for _ in "ab"
        )
        min_match = rng.randint(1, 5)
        assert greedy_string_tiling(
            item, document, min_match
        ) == reference_greedy_tiling(item, document, min_match)


def test_detects_reordered_and_reformatted_items(spark):
    words = random_text(20, "item").split()
    texts = [
        f"{random_text(3, 1)} {' '.join(words[12:])} and {' '.join(words[:12])}",
        "“" + ",\n".join(words).upper() + "”",
        " ".join(words[5:15]),
        " ".join(words[5:14] * 3),
        " ".join(reversed(words)),
    ]
    result_df = find_contamination(
        corpus(spark, texts), benchmark(spark, [(7, " ".join(words))])
    )
    assert [
        (*row[:-1], [tuple(tile) for tile in row.tiles])
        for row in sorted(result_df.collect())
    ] == [
        (0, True, 1, 7, 1.0, [(0, 12, 12), (12, 3, 8)]),
        (1, True, 1, 7, 1.0, [(0, 0, 20)]),
        (2, True, 1, 7, 0.5, [(5, 0, 10)]),
        (3, False, 0, None, 0.0, []),
        (4, False, 0, None, 0.0, []),
    ]


def test_finds_all_matches_when_items_share_a_template(spark, as_on_a_cluster):
    rng = random.Random(2)
    template = "which of the following is".split()
    items = sorted(
        {(*template, *rng.choices("abcd", k=rng.randint(2, 14))) for _ in range(25)}
    )
    texts = [
        template * (i % 2) + rng.choices("abcd", k=rng.randint(0, 25))
        for i in range(80)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        coverages = [
            sum(tile[2] for tile in reference_greedy_tiling(item, text, 3)) / len(item)
            for item in items
        ]
        n_matches = sum(coverage >= 0.7 for coverage in coverages)
        expected.append(
            (
                doc_id,
                n_matches,
                *(
                    (coverages.index(max(coverages)), max(coverages))
                    if n_matches
                    else (None, 0.0)
                ),
            )
        )
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    result_df = find_contamination(
        corpus(spark, list(map(" ".join, texts))), benchmark_df, 3, 0.7
    )
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", "n_items", "item_id", "coverage"),
        expected,
    )


def test_handles_edge_case_documents_and_items(spark):
    suffix = " ".join(random_text(30_000, "long").split()[-12:])
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, suffix),
        (4, random_text(50, "second")),
    ]
    items += [
        (5, random_text(30, "repeated")),
        (5, random_text(30, "repeated")),
        (5, random_text(40, "nameless")),
    ]
    documents_df = corpus(spark, edge_case_rows())
    clean_df = drop_contaminated(documents_df, benchmark(spark, items))
    assert clean_df.dtypes == documents_df.dtypes
    assert [doc_id for doc_id, in collect_sorted_rows(clean_df, "doc_id")] == [
        1,
        2,
        3,
        4,
        6,
        8,
        2**62,
        None,
    ]


def test_handles_empty_inputs(spark):
    assert (
        collect_sorted_rows(
            find_contamination(
                corpus(spark, []), benchmark(spark, [(1, random_text(9, 1))])
            )
        )
        == []
    )
    result_df = find_contamination(
        corpus(spark, [random_text(9, 1)]), benchmark(spark, [])
    )
    assert collect_sorted_rows(result_df) == [(0, False, 0, None, 0.0, [])]


def test_query_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize_text(row):
        return " ".join(re.findall(r"[^\W_]+", row["text"].lower()))

    items = list(map(normalize_text, read_stored_rows(sample_dir, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_stored_rows(sample_dir, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, sample_dir).collect()
        if row.contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
