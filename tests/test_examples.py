"""Tests with hand-computed results for queries that are otherwise only checked against SQL."""

from datetime import date

from pytest import approx

from spendloom.operators import (
    anomalies,
    bills,
    budgets,
    measures,
    population,
    quality,
    reports,
    trends,
)
from spendloom.queries.anomalies import pooled_daily_scores
from spendloom.sources.tables import uniform_budget_plans
from tests.support import (
    make_df,
    money,
    month,
    make_monthly_txns,
    collect_single_row,
    collect_sorted_rows,
    make_txn,
    write_data_folder,
)


def test_double_charges_require_matching_purchases_and_mark_fares_as_routine(spark):
    duplicate_txn = make_txn("2025-01-01", 50)
    rows = [
        duplicate_txn,
        duplicate_txn,
        make_txn("2025-01-02", 20, method="Cash"),
        make_txn("2025-01-02", 20, "Gifts"),
    ]
    rows += [make_txn("2025-01-02", 20)] + [
        make_txn("2025-01-03", 35) for _ in range(3)
    ]
    rows += [make_txn(date(2025, 1, day), 2.5, "Transit") for day in (4, 4, 5, 6)]
    result = quality.double_charges(make_df(spark, rows))
    assert collect_sorted_rows(
        result, "amount", "charges", "is_routine", "overpaid"
    ) == [
        (2.5, 2, True, 0),
        (35, 3, False, 70),
    ]


def test_whitespace_differences_are_spelling_variants(spark):
    # The misspellings are synthetic test data.
    variants = ["café  Nord", "Café Nord\t", "Café Nord\n", "Café　Nord", " Café Nord"]
    names = ["Café Nord"] * 2 + variants + ["Cafe Nord", "CaféNord"]
    result = quality.spelling_variants(
        make_df(spark, [make_txn("2025-01-01", 1, vendor=n) for n in names])
    )
    assert collect_sorted_rows(result, "spelling", "usual_spelling") == [
        (v, "Café Nord") for v in sorted(variants)
    ]


def test_review_lines_are_aligned_without_truncating_category(spark):
    rows = [
        make_txn("2025-01-02", 95.5, "Course Materials"),
        make_txn("2025-01-03", 1234, vendor="A vendor with\na very long name"),
        make_txn("2025-01-04", 123456789, "A category of unusual length", vendor=None),
    ]
    lines = anomalies.format_review_lines(
        make_df(spark, rows).selectExpr("*", "12.4D AS cat_mean", "3D AS z")
    )
    assert [line for (line,) in collect_sorted_rows(lines, "line")] == [
        "2025-01-02 | Course Materials     | Shop                   |      $95.50, usually     $12",
        "2025-01-03 | Food                 | A vendor with a very l |   $1,234.00, usually     $12",
        f"2025-01-04 | A category of unusual length | {'':22} | $123,456,789.00, usually     $12",
    ]


def test_suggested_budget_is_80th_percentile_of_monthly_spend(spark):
    ledger = make_df(
        spark,
        make_monthly_txns([40, 500, 10, 30, 20]) + make_monthly_txns([90], "Gifts"),
    )
    result = budgets.budget_suggestions(
        ledger, uniform_budget_plans(ledger, {"Food": 20})
    )
    assert collect_sorted_rows(result) == [
        (1, "Food", 5, 40, 20, 2),
        (1, "Gifts", 5, 0, None, None),
    ]


def test_latest_budget_is_last_non_null_value(spark):
    rows = [
        make_txn("2025-02-01", 1, budget=70),
        make_txn("2025-01-01", 1),
        make_txn("2025-03-01", 1, budget=None),
    ]
    assert collect_sorted_rows(budgets.latest_budgets(make_df(spark, rows))) == [
        (1, "Food", 70)
    ]


def test_monthly_category_pivot_and_shares(spark):
    ledger = make_df(
        spark,
        make_monthly_txns([30, 8])
        + make_monthly_txns([60], "Rent")
        + make_monthly_txns([10], "Gifts"),
    )
    matrix = reports.month_category_matrix(ledger, {"rent": "Rent"})
    assert collect_sorted_rows(matrix) == [(1, month(0), 60, 40), (1, month(1), 0, 8)]
    shares = collect_sorted_rows(
        measures.category_share(ledger, ["month_start"]),
        "month_start",
        "category",
        "share",
    )
    assert [share for *_, share in shares] == approx([0.3, 0.1, 0.6, 1])


def test_cube_sums_spend_but_not_budgets_across_payment_methods(spark):
    rows = [
        make_txn("2025-01-01", 10),
        make_txn("2025-01-02", 20, method=None),
        make_txn("2025-01-03", 60, account=2),
    ]
    cube = population.measure_cube(make_df(spark, rows)).filter(
        "NOT by_month AND NOT by_category"
    )
    assert collect_sorted_rows(
        cube, "by_method", "payment_method", "spent", "active_accounts", "budget"
    ) == [
        (False, None, 90, 2, 200),
        (True, "Card", 70, 2, 200),
        (True, None, 20, 1, 100),
    ]


def test_tied_peers_have_same_percentile(spark):
    rows = (
        make_monthly_txns([10])
        + make_monthly_txns([20], account=2)
        + make_monthly_txns([10, 30], account=3)
    )
    result = population.category_peer_percentiles(
        make_df(spark, rows + make_monthly_txns([50], account=4))
    )
    ranks = collect_sorted_rows(result, "burn_rate", "percentile", "peer_median")
    assert ranks == [(10, 0.25, 20), (20, 0.75, 20), (20, 0.75, 20), (50, 1, 20)]


def test_refund_does_not_clear_budget_breach(spark):
    rows = [
        make_txn(date(2025, 1, day), amount)
        for day, amount in enumerate([100, 10, 1, -50], 1)
    ]
    breach = collect_single_row(budgets.budget_breach_dates(make_df(spark, rows)))
    assert breach[-4:] == (date(2025, 1, 2), 110, date(2025, 1, 3), 61)


def test_overspend_streak_ends_at_missing_or_within_threshold_month(spark):
    result = budgets.overspend_streaks(
        make_df(spark, make_monthly_txns([120, 130, None, 150, 110, 111, 112, 113]))
    )
    assert collect_sorted_rows(result, "first_month", "months", "overspend") == [
        (month(0), 2, 50),
        (month(5), 3, 36),
    ]


def test_backtest_uses_only_prior_months(spark):
    # Given 10, 40 and 40, the methods forecast 30, 40, 60 and 55; the actual spend is 50.
    result = trends.forecast_backtest(
        make_df(spark, make_monthly_txns([10, 40, None, 40, 50]))
    )
    biases = dict(collect_sorted_rows(result, "method", "bias"))
    assert biases == approx({"burn_rate": -20, "last": -10, "line": 10, "range": 5})


def test_detects_recurring_bills_by_payment_interval(spark):
    def make_payments(vendor, *days):
        return [
            make_txn(f"2025-{day}", 10 + n, vendor=vendor) for n, day in enumerate(days)
        ]

    rows = make_payments("Gym", "05-31", "06-30", "07-31", "08-31", "08-31")
    rows += make_payments("Club", "01-05", "02-05", "03-05", "04-05") * 2
    rows += make_payments(
        "Cafe", "01-01", "01-02", "01-03", "01-04", "01-05", "02-05", "03-05", "04-05"
    )
    rows += make_payments("New", "06-01", "07-01", "08-01")
    result = bills.recurring_bills(make_df(spark, rows)).drop(
        "account_id", "category", "first_date"
    )
    assert collect_sorted_rows(result) == [
        ("Club", 4, 3, date(2025, 4, 5), 13, 1, date(2025, 5, 5), False),
        ("Gym", 5, 3, date(2025, 8, 31), 14, 1, date(2025, 9, 30), True),
    ]


def test_pooled_scores_flag_cross_account_spike(spark, tmp_path):
    rows = [make_txn(date(2025, 1, day), 8 + day, account=day) for day in range(1, 6)]
    rows += [make_txn("2025-01-09", 10, account=account) for account in (1, 2, 3)]
    scores = pooled_daily_scores(spark, write_data_folder(tmp_path, spend_ledger=rows))
    spike = collect_single_row(scores.filter("flagged"))
    assert (spike.txn_date, spike.amount, spike.roll_mean) == (
        date(2025, 1, 9),
        money(30),
        11,
    )
    assert spike.z == approx(19 / 2.5**0.5)
