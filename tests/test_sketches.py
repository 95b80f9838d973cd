"""Compare sketch-based approximate aggregates with exact results."""

import bisect
import random
from collections import Counter, defaultdict

import pytest

from spendloom.operators.sketches import QUANTILES, approx_amount_quantiles
from spendloom.queries import population
from tests.support import (
    make_df,
    month,
    collect_single_row,
    read_stored_rows,
    make_txn,
    filter_usable_rows,
    write_data_folder,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a ledger with more accounts, amounts and vendors per group than a sketch tracks exactly."""
    rng = random.Random(1)
    vendor_weights = {
        "Chain": 300,
        "Just in": 10.5,
        "Borderline": 9,
        "Just out": 7.5,
        None: 672.5,
    }
    rows = [
        make_txn(
            month(rng.randrange(2)),
            round(rng.lognormvariate(4, 1.5), 2),
            account=rng.randrange(50_000),
            vendor=vendor or f"Shop {rng.randrange(40_000)}",
        )
        for vendor in rng.choices(
            list(vendor_weights), list(vendor_weights.values()), k=120_000
        )
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("crowded"), files=8, spend_ledger=rows
    )


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_vendor_reach(spark, data_dir):
    accounts_by_group = defaultdict(list)
    for row in filter_usable_rows(read_stored_rows(data_dir)):
        if row["vendor"] is not None:
            for month_start in (row["txn_date"].replace(day=1), None):
                accounts_by_group[row["vendor"], month_start].append(row["account_id"])
    rows = population.approx_vendor_reach(spark, data_dir).collect()
    assert len(rows) == len(accounts_by_group)
    for row in rows:
        accounts = accounts_by_group[row.vendor, row.month_start]
        exact = len(set(accounts))
        assert row.txns == len(accounts) and row.approx_accounts >= 1
        assert abs(row.approx_accounts - exact) <= max(0.05 * exact, 1)


def test_amount_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for row in filter_usable_rows(read_stored_rows(data_dir)):
        groups[row["category"], row["txn_date"].replace(day=1)].append(row["amount"])
    rows = population.approx_amount_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        amounts = sorted(groups[row.category, row.month_start])
        assert row.txns == len(amounts) and row.p10 <= row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            min_rank = bisect.bisect_left(amounts, row[name]) + 1
            max_rank = bisect.bisect_right(amounts, row[name])
            tolerance = 0.001 * row.txns + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row.txns <= max_rank + tolerance
            )


def test_quantiles_preserve_max_decimal_amount(spark):
    row = make_txn("2025-01-01", "9999999999999999.99")
    assert (
        collect_single_row(approx_amount_quantiles(make_df(spark, [row])))[3:]
        == (row["amount"],) * 4
    )


def test_frequent_vendors(spark, data_dir):
    vendor_counts = defaultdict(Counter)
    for row in filter_usable_rows(read_stored_rows(data_dir)):
        if row["vendor"] is not None:
            vendor_counts[row["category"]][row["vendor"]] += 1
    rows = population.approx_frequent_vendors(spark, data_dir).collect()
    for row in rows:
        exact = vendor_counts[row.category][row.vendor]
        total = vendor_counts[row.category].total()
        assert row.category_txns == total
        assert exact >= 0.008 * total and abs(row.approx_txns - exact) <= 0.002 * total
    frequent = {
        (category, vendor)
        for category, counts in vendor_counts.items()
        for vendor, count in counts.most_common(100)
        if 100 * count >= counts.total()
    }
    assert frequent and frequent <= {(row.category, row.vendor) for row in rows}
