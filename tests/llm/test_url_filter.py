"""Tests for classifying URLs by host and path rules. All URLs are synthetic."""

import random

from spendloom.llm import queries
from spendloom.llm.url_filter import (
    filter_allowed_pages,
    classify_urls,
    create_rule_table,
)
from tests.llm.support import assert_matches_equivalent_sql, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "page_id long, url string")
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.ORG/es/x?q#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/17", "example.org", "/EN/17", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        (
            "x://com/de/://example.org/es/",
            "com",
            "/de/://example.org/es/",
            "com/de/",
            "block",
        ),
        ("http://É.net/de/", "É.net", "/de/", None, "allow"),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = pages(spark, enumerate(case[0] for case in cases))
    classified_df = classify_urls(pages_df, create_rule_table(spark, queries.URL_RULES))
    assert collect_sorted_rows(classified_df) == [
        (n, *case) for n, case in enumerate(cases)
    ]


def test_hash_prefix_collisions_are_resolved_by_full_digest(spark, as_on_a_cluster):
    rng = random.Random(1)

    def make_host_and_path(max_parts):
        host = ".".join(rng.choices("abc", k=rng.randint(2, max_parts)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, max_parts)))

    rules = [
        (*make_host_and_path(4), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    host_path_pairs = [make_host_and_path(6) for _ in range(400)]
    expected = []
    for n, (host, path) in enumerate(host_path_pairs):
        matching_rules = [
            (len(h + p), verdict == "block", len(h), h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append((n, *max(matching_rules, default=(None, "block"))[-2:]))
    pages_df = pages(
        spark, enumerate(f"http://{host}{path}" for host, path in host_path_pairs)
    )
    classified_df = classify_urls(
        pages_df, create_rule_table(spark, rules), default="block", prefix_bytes=1
    )
    assert collect_sorted_rows(classified_df, "page_id", "rule", "verdict") == expected


def test_handles_edge_case_pages_and_rules(spark):
    long_url = "http://" + "a." * 20_000 + "test/" + "b" * 100_000
    rows = [
        (1, "http://ok.net"),
        (1, "http://ok.net"),
        (None, None),
        (2, long_url),
        (1, "a://TEST"),
    ]
    rules = [
        ("Test", None, "block"),
        ("test", "", "allow"),
        (None, "", "block"),
        ("net", "", None),
    ]
    pages_df = pages(spark, rows)
    allowed_df = filter_allowed_pages(pages_df, create_rule_table(spark, rules * 2))
    assert allowed_df.dtypes == pages_df.dtypes
    assert_same_rows(collect_sorted_rows(allowed_df, "page_id", "url"), rows[:3])


def test_handles_empty_pages_and_empty_rules(spark):
    assert (
        collect_sorted_rows(
            classify_urls(pages(spark, []), create_rule_table(spark, queries.URL_RULES))
        )
        == []
    )
    unmatched_df = classify_urls(
        pages(spark, [(1, "a://b/c")]), create_rule_table(spark, [])
    )
    assert collect_sorted_rows(unmatched_df) == [
        (1, "a://b/c", "b", "/c", None, "allow")
    ]


def test_query_matches_equivalent_sql(spark, sample_dir):
    assert_matches_equivalent_sql(spark, queries.url_verdicts, sample_dir)
