"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from spendloom.llm import pivots, queries
from spendloom.llm.arrays import to_binary_array
from spendloom.llm.components import connected_components
from spendloom.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from spendloom.llm.shingles import LinkRule
from tests.llm.support import (
    assert_matches_equivalent_sql,
    corpus,
    edge_case_rows,
    random_text,
)
from tests.support import assert_same_rows, collect_sorted_rows


def shingles(text, width):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_join(texts, width, percent):
    """Return (index, shingle count, smallest index in its component, link count) for each text."""
    shingle_sets = [shingles(text, width) for text in texts]
    roots, n_links = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return list(zip(range(len(shingle_sets)), map(len, shingle_sets), roots, n_links))


def generate_near_duplicates(seed):
    """Generate an edit chain, tight and loose clusters, texts sharing a passage, and short texts."""
    rng = random.Random(seed)

    def apply_random_edits(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = [
                f"w{rng.randrange(50)}"
            ] * rng.randint(0, 1)
        return " ".join(words)

    texts = [random_text(80, "chain")]
    for _ in range(120):
        texts.append(apply_random_edits(texts[-1], rng.randint(1, 2)))
    texts += [
        apply_random_edits(random_text(300, "tight"), rng.randint(0, 2))
        for _ in range(40)
    ]
    texts += [
        apply_random_edits(random_text(100, "loose"), rng.randint(0, 6))
        for _ in range(40)
    ]
    texts += [
        f"{random_text(100, 'quoted')} {random_text(rng.randint(1, 30), i)}"
        for i in range(30)
    ]
    texts += [" ".join(rng.choices("aAb", k=rng.randint(0, 9))) for _ in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, percent", [(1, 50), (3, 90), (5, 80), (2, 100), (2, 30)]
)
def test_prefix_filter_bounds_hold_for_all_linked_pairs(width, percent):
    rule = LinkRule(width, Fraction(percent, 100))
    texts = generate_near_duplicates(percent)
    values, offsets = rule.sets(pa.array(texts))
    sizes = offsets[1:] - offsets[:-1]
    hashes = rule.runs(values, offsets, sizes).tolist()
    runs = [hashes[start:end] for start, end in pairwise(offsets)]
    prefixes = [
        set(doc_runs[:length])
        for doc_runs, length in zip(runs, rule.leading_runs(sizes))
    ]
    shingle_sets = [shingles(text, width) for text in texts]
    assert sizes.tolist() == list(map(len, shingle_sets))
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and rule.links(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        ):
            for left, right in ((a, b), (b, a)):
                assert len(set(runs[left]) - set(runs[right])) <= rule.spoilable_runs(
                    sizes[left]
                )
                assert len(prefixes[left] & prefixes[right]) >= rule.shared_runs(
                    sizes[left]
                )


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 97)])
def test_join_region_matches_brute_force(width, percent):
    rule = LinkRule(width, Fraction(percent, 100))
    texts = [t for t in generate_near_duplicates(width) if t]
    values, offsets = rule.sets(pa.array(texts))
    node_ids = range(len(texts))
    region = {
        "node": node_ids,
        "side": node_ids,
        "shingles": to_binary_array(values, 8 * offsets),
    }
    region |= {"n_rows": [1] * len(texts), "resident": [True] * len(texts)}
    actual = [
        tuple(row.values())
        for row in pivots.join_region(rule, pa.table(region)).to_pylist()
    ]
    assert actual == [
        (node, root, n_links)
        for node, _, root, n_links in brute_force_jaccard_join(texts, width, percent)
        if n_links
    ]


def test_pivot_cell_assignment_is_consistent_across_blocks():
    rule = LinkRule(3, Fraction(9, 10))
    texts = [text for text in generate_near_duplicates(7) if text]
    values, offsets = rule.sets(pa.array(texts))
    shingle_sets = to_binary_array(values, 8 * offsets)

    def assign_cells(members):
        nodes = [*range(20), *members]
        block = {
            "node": nodes,
            "shingles": shingle_sets.take(nodes),
            "block": [0] * len(nodes),
        }
        block["candidate"] = [i < 20 for i in range(len(nodes))]
        return pivots.assign_pivot_cells(rule, pa.table(block)).to_pylist()

    assert assign_cells(range(200)) == [
        row
        for start in range(0, 200, 10)
        for row in assign_cells(range(start, start + 10))
    ]


@pytest.mark.parametrize("counted", [True, False])
def test_oversized_regions_match_brute_force(spark, counted):
    texts = generate_near_duplicates(1)
    groups_df = jaccard_groups(
        corpus(spark, texts), 3, 0.9, 36_000, count_links=counted
    )
    assert collect_sorted_rows(groups_df) == [
        row[: 3 + counted] for row in brute_force_jaccard_join(texts, 3, 90)
    ]


def test_handles_edge_case_rows_and_threshold_boundary(spark, as_on_a_cluster):
    words = random_text(14, "edge").split()
    boundary_rows = [
        (20, " ".join(words)),
        (21, "\n".join(words[:12]).replace("a", "A")),
        (22, " ".join(words[3:])),
    ]
    rows = (
        edge_case_rows()
        + boundary_rows
        + [(23, random_text(40, "nameless")), (24, " ONE ")]
    )
    expected = [
        (1, 0, 1, 0),
        (2, 0, 2, 0),
        (3, 0, 3, 0),
        (None, 0, None, 0),
        (8, 1, 8, 0),
    ]
    expected += [(4, 1, 4, 1), (24, 1, 4, 1), (None, 36, 23, 1), (23, 36, 23, 1)]
    expected += [(5, 56, 5, 1), (6, 46, 6, 0)] * 2 + [
        (-7, 29_996, -7, 0),
        (2**62, 1, 2**62, 0),
    ]
    expected += [(20, 10, 20, 1), (21, 8, 20, 1), (22, 7, 22, 0)]
    assert_same_rows(collect_sorted_rows(jaccard_groups(corpus(spark, rows))), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    near_duplicates = [
        (doc_id, random_text(200, "hot") + f" {doc_id % 3}")
        for doc_id in range(100, 140)
    ]
    documents_df = corpus(
        spark,
        edge_case_rows()
        + near_duplicates
        + [(2, ""), (23, random_text(40, "nameless"))],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert [doc_id for doc_id, in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        -7,
        1,
        2,
        2,
        3,
        4,
        5,
        6,
        6,
        8,
        23,
        100,
        2**62,
        None,
    ]


def test_connected_components_merges_chain_across_tasks(spark):
    shuffled_nodes = random.Random(2).sample(range(60), 60)
    links_df = spark.createDataFrame(
        [*pairwise(shuffled_nodes), (70, 71)], "node long, root long"
    )
    expected = [(node, 0) for node in range(60)] + [(70, 70), (71, 70)]
    assert (
        collect_sorted_rows(connected_components(links_df, links_per_task=25))
        == expected
    )


def test_handles_empty_input(spark):
    assert collect_sorted_rows(jaccard_groups(corpus(spark, []))) == []


def test_query_matches_equivalent_sql(spark, sample_dir):
    assert_matches_equivalent_sql(spark, queries.similar_documents, sample_dir)
