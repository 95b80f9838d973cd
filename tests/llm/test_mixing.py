"""Tests for sampling sources to match target mixture weights."""

from collections import Counter, defaultdict

import pytest

from spendloom.llm import queries
from spendloom.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from tests.llm.support import corpus, edge_case_rows
from tests.support import collect_sorted_rows


def weights(spark, **weight_by_source):
    return spark.createDataFrame(
        list(weight_by_source.items()), "source string, weight long"
    )


def get_target_and_sampled_counts(plan):
    sampled = Counter()
    for row in plan:
        sampled[row.source] += row.taken
    return {row.source: row.target for row in plan}, sampled


def test_assigns_weights_cyclically_in_code_point_order(spark):
    rows = [(1, "", source) for source in (None, "b", "é", "B", "a", "b")]
    actual = dict(
        collect_sorted_rows(assign_cyclic_weights(corpus(spark, rows), (5, 2, 1)))
    )
    assert actual == {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}


def test_redistributes_excess_budget_from_capped_sources(spark, as_on_a_cluster):
    # Of 100,000 words, "tiny" is allocated 50,000 but capped at 3,000. That raises "small" from
    # 20,000 to 38,800, so it is capped at 30,000, and the other two split 67,000 in a 2:1 ratio.
    sizes = {"tiny": 1_000, "small": 10_000, "large": 29_000, "hot": 60_000}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    documents = corpus(spark, [(n, "word", source) for n, source in enumerate(sources)])
    plan = plan_mix(
        documents, weights(spark, tiny=5, small=2, large=2, hot=1)
    ).collect()
    targets, sampled = get_target_and_sampled_counts(plan)
    assert targets == pytest.approx(
        {"tiny": 3e3, "small": 3e4, "large": 134e3 / 3, "hot": 67e3 / 3}
    )
    assert sampled == {"tiny": 3_000, "small": 30_000, "large": 44_667, "hot": 22_333}
    assert {row.copies for row in plan if row.source == "large"} == {1, 2}


def test_smaller_budget_sample_is_subset_of_larger(spark):
    documents = corpus(spark, [(n, "w " * (n % 9), "ab"[n % 2]) for n in range(300)])
    copies = defaultdict(list)
    plan = plan_mix(documents, weights(spark, a=3, b=1), budgets=(0, 0.1, 0.5, 1.5, 9))
    for doc_id, _, count in sorted(
        collect_sorted_rows(plan, "doc_id", "budget", "copies")
    ):
        copies[doc_id].append(count)
    assert len(copies) == 300
    assert all(c == sorted(c) and (c[0], c[-1]) == (0, 3) for c in copies.values())


def test_mix_matches_planned_copies_for_edge_case_rows(spark):
    documents = corpus(spark, edge_case_rows() + [(9, "no weight", "other")])
    weights_df = weights(spark, web=5, books=1)
    plan = plan_mix(documents, weights_df).collect()
    assert len(plan) == len(edge_case_rows()) + 1
    assert {row.copies for row in plan if row.source == "web"} == {3}
    assert {
        (row.copies, row.target) for row in plan if row.source in ("other", None)
    } == {(0, 0)}

    mixed_df = mix_documents(documents.repartition(5), weights_df)
    assert mixed_df.dtypes == documents.dtypes
    planned_counts = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert Counter(collect_sorted_rows(mixed_df, "doc_id", "source")) == planned_counts


def test_handles_empty_input(spark):
    documents = corpus(spark, [])
    assert (
        collect_sorted_rows(plan_mix(documents, assign_cyclic_weights(documents, (1,))))
        == []
    )
    assert collect_sorted_rows(mix_documents(documents, weights(spark, web=1))) == []


def test_query_approximates_targets_without_python_udfs(spark, sample_dir):
    result = queries.source_mix(spark, sample_dir)
    plan = result.collect()
    targets, sampled = get_target_and_sampled_counts(plan)
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan))
    for source, target in targets.items():
        assert (
            abs(sampled[source] - target)
            <= max(r.size for r in plan if r.source == source) / 2
        )
    assert all(row.taken <= 3 * row.size for row in plan)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
