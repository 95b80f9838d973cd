"""Tests for line-level deduplication across documents."""

from spendloom.llm import queries
from spendloom.llm.line_dedup import drop_shared_lines
from tests.llm.support import assert_matches_equivalent_sql, corpus, edge_case_rows
from tests.support import assert_same_rows, collect_sorted_rows

FOOTER = "All rights reserved"


def test_keeps_duplicate_line_only_in_lowest_doc_id(spark, as_on_a_cluster):
    rows = [
        (9, f"own line of nine\n\t{FOOTER.upper()} \r\nnine char\n{FOOTER}\n"),
        (4, f"{FOOTER}\nnine char\n{FOOTER}"),
        (7, FOOTER),
        (5, "twice in one text\ntwice in one text\nÉ is not lowered"),
        (6, "é is not lowered"),
    ]
    assert collect_sorted_rows(drop_shared_lines(corpus(spark, rows))) == [
        (4, f"{FOOTER}\nnine char\n{FOOTER}", 3, 0),
        (5, "twice in one text\ntwice in one text\nÉ is not lowered", 3, 0),
        (6, "é is not lowered", 1, 0),
        (7, "", 1, 1),
        (9, "own line of nine\nnine char\n", 5, 2),
    ]


def test_removes_frequent_line_from_all_documents_without_keep_first(
    spark, as_on_a_cluster
):
    texts = [f"{FOOTER}\nin a pair of texts {n // 2}" for n in range(40)]
    deduped_df = drop_shared_lines(
        corpus(spark, texts), min_documents=3, keep_first=False
    )
    assert collect_sorted_rows(deduped_df) == [
        (n, f"in a pair of texts {n // 2}", 2, 1) for n in range(40)
    ]


def test_null_and_duplicate_ids_are_deduplicated_but_do_not_raise_document_count(spark):
    rows = [
        (1, FOOTER),
        (2, f"{FOOTER}\nfirst"),
        (2, f"second\n{FOOTER}"),
        (None, FOOTER),
    ]
    rows += [(None, "only without an id"), (3, "only without an id")]
    expected = [(1, FOOTER), (2, "first"), (2, "second"), (None, ""), *rows[-2:]]
    assert_same_rows(
        collect_sorted_rows(drop_shared_lines(corpus(spark, rows)), "doc_id", "text"),
        expected,
    )


def test_edge_case_rows_are_unchanged(spark):
    expected = [
        (doc_id, text or "", (text or "").count("\n") + 1, 0)
        for doc_id, text, _ in edge_case_rows()
    ]
    assert_same_rows(
        collect_sorted_rows(drop_shared_lines(corpus(spark, edge_case_rows()))),
        expected,
    )


def test_handles_empty_input(spark):
    assert collect_sorted_rows(drop_shared_lines(corpus(spark, []))) == []


def test_query_matches_equivalent_sql(spark, sample_dir):
    assert_matches_equivalent_sql(spark, queries.shared_lines, sample_dir)
