"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import functions as F

from spendloom.queries import equivalent_sql
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = "key row size draw count digest spans score copies shard host rule verdict id".split()


def random_text(n_words, seed):
    """Generate random words that are very unlikely to occur under any other seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstué", k=7)) for _ in range(n_words)
    )


def corpus(spark, rows, partitions=3):
    """Build documents from texts or ``(doc_id, text[, source])`` tuples, plus conflicting columns."""
    records = [
        (i, row, "web") if not isinstance(row, tuple) else (*row, "web")[:3]
        for i, row in enumerate(rows)
    ]
    df = spark.createDataFrame(records, "doc_id long, text string, source string")
    return with_conflicting_columns(df.coalesce(partitions))


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit(None).cast("string") for name in CONFLICTING_COLUMNS}
    )


def edge_case_rows():
    """Return rows covering nulls, empty and very long texts, duplicates and one ID with two texts."""
    duplicate_text = random_text(60, "repeated")
    return [
        (1, None, None),
        (2, "", "web"),
        (3, " \t\n", None),
        (4, "one", "books"),
        (5, duplicate_text, "web"),
        (5, duplicate_text, "web"),
        (6, random_text(50, "first"), "books"),
        (6, random_text(50, "second"), "books"),
        (None, random_text(40, "nameless"), "web"),
        (None, None, None),
        (-7, random_text(30_000, "long"), "books"),
        (8, "x" * 150_000, "web"),
        (2**62, "日本語 😀 naïve İstanbul", "web"),
    ]


def assert_matches_equivalent_sql(spark, query, data_dir):
    columns, expected = run_sql(equivalent_sql(query), data_dir)
    result_df = query(spark, data_dir)
    assert expected and result_df.columns == columns
    assert_same_rows(collect_sorted_rows(result_df), expected)
