"""Test the ML models for holdout accuracy, determinism and data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime
from statistics import fmean

import numpy as np
import pytest
from pytest import approx

from spendloom.models.categories import predict_categories
from spendloom.models.overspend import build_overspend_cases, predict_overspend_risk
from spendloom.models.segments import segment_accounts, build_spending_profiles
from spendloom.policy import FIXED_COSTS
from spendloom.queries import predictions
from spendloom.queries.predictions import TRAINING_CUTOFF as CUTOFF
from tests.support import (
    make_df,
    collect_sorted_rows,
    read_stored_rows,
    make_txn,
    filter_usable_rows,
)


def split_transactions(data_dir):
    train_rows, scoring_rows = [], []
    for row in {
        row["transaction_id"]: row for row in read_stored_rows(data_dir)
    }.values():
        is_training = row["category"] is not None and row["posted_at"].date() < CUTOFF
        (train_rows if is_training else scoring_rows).append(row)
    return train_rows, scoring_rows


def test_predicts_known_category_for_all_non_training_rows(spark, data_dir):
    train_rows, scoring_rows = split_transactions(data_dir)
    rows = predictions.category_prediction(spark, data_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (
            r["transaction_id"],
            r["account_id"],
            "fill" if r["category"] is None else "test",
        )
        + (r["category"],)
        for r in scoring_rows
    )
    assert {row.predicted_category for row in rows} <= {
        row["category"] for row in train_rows
    }
    assert all(0 < row.confidence <= 1 for row in rows)


def test_category_model_beats_vendor_mode_baseline(spark, sample_dir):
    train_rows, scoring_rows = split_transactions(sample_dir)
    overall = Counter(row["category"] for row in train_rows)
    by_vendor = defaultdict(Counter)
    for row in train_rows:
        if row["vendor"] is not None:
            by_vendor[row["vendor"]][row["category"]] += 1
    baseline = fmean(
        by_vendor.get(row["vendor"], overall).most_common(1)[0][0] == row["category"]
        for row in scoring_rows
        if row["category"] is not None
    )
    test_rows = (
        predictions.category_prediction(spark, sample_dir)
        .filter("role = 'test'")
        .collect()
    )
    accuracy = fmean(row.predicted_category == row.category for row in test_rows)
    assert len(test_rows) > 500 and accuracy > baseline
    assert fmean(row.confidence for row in test_rows) == approx(accuracy, abs=0.03)


def test_predictions_ignore_holdout_labels_and_row_order(spark, awkward_dir):
    rows = read_stored_rows(awkward_dir)
    relabelled = [
        {**row, "category": "Other"} if row["posted_at"].date() >= CUTOFF else row
        for row in rows
    ]
    expected, actual = (
        collect_sorted_rows(predict_categories(ledger, CUTOFF).drop("role", "category"))
        for ledger in (
            make_df(spark, rows),
            make_df(spark, relabelled[::-1]).repartition(5),
        )
    )
    assert expected == actual


def test_returns_no_predictions_without_training_data(spark):
    rows = [
        make_txn("2025-01-01", 5, None),
        make_txn("2025-08-31", 5, posted_at=datetime(2025, 9, 1)),
    ]
    assert predict_categories(make_df(spark, rows), CUTOFF).collect() == []


def build_overspend_examples(data_dir):
    """Return (budget, early spend, overran) keyed by account, category and month."""
    monthly_rows, cases = defaultdict(list), {}
    for row in filter_usable_rows(read_stored_rows(data_dir)):
        monthly_rows[
            row["account_id"], row["category"], row["txn_date"].replace(day=1)
        ].append(row)
    for key, rows in monthly_rows.items():
        early_rows = [row for row in rows if row["txn_date"].day <= 10]
        budget = max((row["budget_allocated"] or 0 for row in early_rows), default=0)
        if budget > 0:
            overran = 10 * sum(row["amount"] for row in rows) > 11 * budget
            cases[key] = budget, sum(row["amount"] for row in early_rows), overran
    return cases


def test_scores_risk_for_all_holdout_cases(spark, data_dir):
    rows = predictions.overspend_risk(spark, data_dir).collect()
    expected = [
        key + case
        for key, case in build_overspend_examples(data_dir).items()
        if key[2] >= CUTOFF
    ]
    assert expected and sorted(row[:6] for row in rows) == sorted(expected)
    assert all(0 <= row.risk <= 1 for row in rows)


def test_risk_model_beats_base_rate_by_category_and_early_spend(spark, sample_dir):
    outcomes = defaultdict(list)
    for (_, category, month_start), (
        budget,
        early_spent,
        overran,
    ) in build_overspend_examples(sample_dir).items():
        if month_start < CUTOFF:
            outcomes[category, 2 * early_spent > budget].append(overran)
    base_rates = {key: fmean(values) for key, values in outcomes.items()}
    rows = predictions.overspend_risk(spark, sample_dir).collect()
    baseline_brier = fmean(
        (
            base_rates.get((row.category, 2 * row.early_spent > row.budget), 0.5)
            - row.overran
        )
        ** 2
        for row in rows
    )
    assert len(rows) > 500
    assert fmean((row.risk - row.overran) ** 2 for row in rows) < 0.9 * baseline_brier


def test_risk_does_not_leak_data_after_day_ten(spark, awkward_dir):
    rows = filter_usable_rows(read_stored_rows(awkward_dir))
    as_of_rows = [row for row in rows if row["txn_date"] <= date(2025, 10, 10)]
    full_result, as_of_result = (
        collect_sorted_rows(
            predict_overspend_risk(
                build_overspend_cases(make_df(spark, ledger)), CUTOFF
            )
            .filter("month_start = '2025-10-01'")
            .drop("overran")
        )
        for ledger in (rows, as_of_rows)
    )
    assert full_result and full_result == as_of_result


def test_assigns_accounts_to_nearest_centroid(spark, data_dir):
    spend = defaultdict(Counter)
    for row in filter_usable_rows(read_stored_rows(data_dir)):
        if row["amount"] > 0 and row["category"] not in FIXED_COSTS:
            spend[row["account_id"]][row["category"]] += row["amount"]
    categories = sorted({category for totals in spend.values() for category in totals})
    profiles = {
        account: np.array(
            [float(totals[category] / totals.total()) for category in categories]
        )
        for account, totals in spend.items()
    }
    rows = predictions.account_segments(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (account, totals.total()) for account, totals in spend.items()
    )
    assert {row.segment for row in rows} == set(range(5))
    centroids = [
        np.mean(
            [profiles[row.account_id] for row in rows if row.segment == segment], axis=0
        )
        for segment in range(5)
    ]
    for row in rows:
        distances = [
            math.dist(profiles[row.account_id], centroid) for centroid in centroids
        ]
        assert row.distance == approx(distances[row.segment], abs=1e-9)
        assert row.distance <= min(distances) + 1e-9


def test_segments_do_not_depend_on_partitioning(spark, sample_dir, settings):
    expected = collect_sorted_rows(
        predictions.account_segments(spark, sample_dir), "account_id", "segment"
    )
    settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    actual = collect_sorted_rows(
        predictions.account_segments(spark, sample_dir), "account_id", "segment"
    )
    assert actual == expected


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_up_to_k_distinct_profiles_get_separate_segments(spark, kinds):
    # One common profile at many scales, plus a few that differ from it by only a few cents.
    account_amounts = [(scale, scale * 2) for scale in range(1, 200)]
    account_amounts += [(1000, 2000 + cents / 100) for cents in range(1, kinds)]
    rows = [
        make_txn("2025-01-01", amount, category, account=account)
        for account, amounts in enumerate(account_amounts)
        for category, amount in zip("AB", amounts)
    ]
    assignments = segment_accounts(
        build_spending_profiles(make_df(spark, rows))
    ).collect()
    segment_sizes = Counter(row.segment for row in assignments)
    assert sorted(segment_sizes.values()) == [1] * (kinds - 1) + [199]
    assert all(row.distance == approx(0, abs=1e-9) for row in assignments)


def test_profiles_stay_sparse_with_high_cardinality_categories(spark):
    rows = [
        make_txn("2025-01-01", amount, category, account=account)
        for account in range(200)
        for category, amount in (("Food", 30), (f"Hobby {account}", 10))
    ]
    profiles = build_spending_profiles(make_df(spark, rows))
    assert {tuple(p.share for p in row.profile) for row in profiles.collect()} == {
        (0.75, 0.25)
    }
    # Food shares are equal. The centroid has 0.25 / 200 per hobby; an account has 0.25 for its own.
    distances = [row.distance for row in segment_accounts(profiles, k=1).collect()]
    assert distances == approx([0.25 * math.sqrt(199 / 200)] * 200)
