"""Test single-pass masked outlier detection against an iterative reference implementation."""

import statistics
from collections import defaultdict

import pytest

from spendloom.operators.masking import masked_outliers
from spendloom.policy import FIXED_COSTS
from spendloom.queries import anomalies
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    read_stored_rows,
    make_txn,
    filter_usable_rows,
)


def reference_masked_outliers(rows, threshold=2.5):
    groups, outliers = defaultdict(list), set()
    for row in filter_usable_rows(rows):
        if row["category"] not in FIXED_COSTS:
            groups[row["account_id"], row["category"]].append(row)
    for group_key, remaining in groups.items():
        for iteration in range(1, len(remaining)):
            amounts = [row["amount"] for row in remaining]
            if len(set(amounts)) < 2:
                break
            mean, stddev = statistics.mean(amounts), statistics.stdev(amounts)
            scored = [
                (row, float((row["amount"] - mean) / stddev)) for row in remaining
            ]
            outliers |= {
                (
                    row["transaction_id"],
                    *group_key,
                    row["amount"],
                    iteration,
                    float(mean),
                    z,
                )
                for row, z in scored
                if z > threshold
            }
            remaining = [row for row, z in scored if z <= threshold]
            if len(remaining) == len(scored):
                break
    return list(outliers)


def test_matches_iterative_reference(spark, data_dir):
    expected = reference_masked_outliers(read_stored_rows(data_dir))
    assert max(row[4] for row in expected) > 3
    assert_same_rows(
        collect_sorted_rows(anomalies.masked_outliers(spark, data_dir)), expected
    )


def make_masked_outlier_rows(account=1):
    """Build a constant baseline plus outliers that each mask all smaller outliers."""
    amounts = [1] * 30 + [3**power for power in range(1, 31)]
    return [make_txn("2025-01-01", amount, account=account) for amount in amounts]


def test_has_no_iteration_limit(spark):
    rows = make_masked_outlier_rows()
    expected = reference_masked_outliers(rows)
    assert len(expected) == 30 and max(row[4] for row in expected) > 25
    assert_same_rows(
        collect_sorted_rows(masked_outliers(make_df(spark, rows))), expected
    )


def test_chunked_scan_matches_reference(spark, as_on_a_cluster):
    amounts = [10, 11, 12] * 80 + [*range(500, 514), 500, 60, 61]
    rows = make_masked_outlier_rows() + [
        make_txn("2025-01-01", amount, account=2) for amount in amounts
    ]
    outliers_df = masked_outliers(make_df(spark, rows), leg_length=8)
    assert_same_rows(collect_sorted_rows(outliers_df), reference_masked_outliers(rows))


def test_stops_at_first_non_outlier(spark):
    # 50 would be an outlier among the 1s, but the 100s that mask it are never removed.
    rows = [make_txn("2025-01-01", amount) for amount in [1] * 20 + [50] + [100] * 20]
    assert masked_outliers(make_df(spark, rows)).collect() == []


def test_rejects_threshold_below_one(spark):
    with pytest.raises(ValueError):
        masked_outliers(make_df(spark, make_masked_outlier_rows()), threshold=0.5)
