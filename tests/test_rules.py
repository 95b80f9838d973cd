"""Test the business rules of each measure, report and anomaly detector on small examples."""

from datetime import date

from pyspark.sql import functions as F
from pytest import approx

from spendloom.functions import labels
from spendloom.functions.moments import stddev_from_moments
from spendloom.functions.money import clip_lower, rounded_quotient, safe_divide
from spendloom.operators import (
    anomalies,
    budgets,
    dashboard,
    measures,
    periods,
    reports,
    trends,
)
from spendloom.operators.ledger import LedgerFilter, pool_accounts, filter_ledger
from spendloom.operators.summaries import CATEGORY_MONTH, summarise
from spendloom.sources.tables import read_ledger
from tests.support import (
    make_df,
    money,
    make_monthly_txns,
    collect_single_row,
    collect_sorted_rows,
    make_txn,
)


def test_repeated_budget_is_counted_once(spark):
    rows = [
        make_txn("2025-01-05", 30),
        make_txn("2025-01-05", 10),
        make_txn("2025-01-20", 20),
    ]
    result = collect_single_row(measures.evaluate_measures(make_df(spark, rows), by=[]))
    assert (result.spent, result.avg_transaction, result.budget, result.variance) == (
        60,
        20,
        100,
        -40,
    )
    assert (result.variance_pct, result.days_left) == approx((-0.4, 4 / 3))


def test_budgets_sum_across_accounts_but_not_payment_methods(spark):
    rows = [
        make_txn("2025-01-05", 1, account=a, method=m)
        for a in (1, 2)
        for m in ("Card", "Cash")
    ]
    ledger = make_df(spark, rows)
    assert collect_sorted_rows(measures.evaluate_measures(ledger, []), "budget") == [
        (200,)
    ]
    assert (
        collect_sorted_rows(
            measures.evaluate_measures(ledger, ["payment_method"]), "budget"
        )
        == [(200,)] * 2
    )


def test_reports_use_first_budget_and_measures_use_max(spark):
    ledger = make_df(
        spark,
        [make_txn("2025-01-09", 1, budget=120), make_txn("2025-01-02", 1, budget=100)],
    )
    assert collect_single_row(reports.monthly_trend(ledger)).budget == 100
    assert collect_single_row(measures.budget_variance(ledger)).budget == 120


def test_only_month_number_measures_merge_months_across_years(spark):
    ledger = make_df(
        spark,
        [
            make_txn("2024-01-01", 100, budget=80),
            make_txn("2025-01-01", 300, budget=80),
        ],
    )
    rates = collect_sorted_rows(
        measures.monthly_burn_rate(ledger), "burn_rate", "burn_rate_by_month_no"
    )
    assert rates == [(200, 400)]
    assert collect_sorted_rows(
        measures.budget_variance(ledger), "budget", "budget_by_month_no"
    ) == [(160, 80)]


def test_over_budget_and_alert_thresholds_are_exclusive(spark):
    status = budgets.budget_status(
        make_df(spark, make_monthly_txns([100, 110, 110.01]))
    )
    assert collect_sorted_rows(status, "over_budget", "alert") == [
        (False, False),
        (True, False),
        (True, True),
    ]


def test_months_without_transactions_are_gap_filled(spark):
    ledger = make_df(spark, make_monthly_txns([100, 150, None, 60]))
    changes = periods.mom_change(ledger).orderBy("month_start").collect()
    assert [(row.mom_change, row.arrow) for row in changes] == [
        (0, 0),
        (0.5, 1),
        (-1, -1),
        (0, 0),
    ]
    totals = periods.cumulative_spending(ledger, grain="month")
    assert collect_sorted_rows(totals, "cumulative") == [(100,), (250,), (250,), (310,)]


def test_year_to_date_resets_on_day_without_transactions(spark):
    ledger = make_df(spark, [make_txn("2024-12-31", 100), make_txn("2025-01-02", 50)])
    totals = collect_sorted_rows(
        periods.cumulative_spending(ledger), "cumulative", "year_to_date"
    )
    assert totals == [(100, 0), (100, 100), (150, 50)]


def test_share_mom_change_and_cumulative_use_rows_outside_filter(spark):
    rows = [
        make_txn("2024-12-10", 100, "A"),
        make_txn("2025-01-10", 30, "A"),
        make_txn("2025-01-10", 70, "B"),
        make_txn("2025-01-25", 20, "A"),
        make_txn("2025-01-10", 999, "A", vendor="Elsewhere"),
    ]
    ledger_filter = LedgerFilter(
        None, ["A"], ["Shop"], date(2025, 1, 1), date(2025, 1, 15)
    )
    result = collect_single_row(
        measures.sliced_measures(make_df(spark, rows), ledger_filter)
    )
    assert (result.spent, result.share, result.mom_change, result.cumulative) == (
        30,
        0.3,
        -0.5,
        150,
    )


def test_unset_filter_matches_all_rows_and_empty_list_matches_none(spark):
    ledger = make_df(spark, [make_txn("2025-01-01", 1, vendor=None)])
    assert filter_ledger(ledger, LedgerFilter()).count() == 1
    assert filter_ledger(ledger, LedgerFilter(vendors=[])).count() == 0


def test_left_joins_transactions_to_calendar(spark):
    ledger = make_df(spark, [make_txn("2024-02-29", 1), make_txn(None, 2)])
    calendar = periods.calendar_table(ledger)
    assert calendar.count() == 366
    joined = collect_sorted_rows(
        periods.join_calendar(ledger, calendar), "amount", "weekday_name"
    )
    assert joined == [(1, "Thursday"), (2, None)]


def collect_flagged_z_scores(spark, amounts, category="Food"):
    ledger = make_df(
        spark, [make_txn("2025-01-01", amount, category) for amount in amounts]
    )
    return [row.z for row in anomalies.transaction_anomalies(ledger).collect()]


def test_flags_only_high_variable_cost_outliers_with_at_least_nine_rows(spark):
    assert collect_flagged_z_scores(spark, [10] * 8 + [100]) == approx([8 / 3])
    assert collect_flagged_z_scores(spark, [10] * 7 + [100]) == []
    assert collect_flagged_z_scores(spark, [100] * 8 + [10]) == []
    assert collect_flagged_z_scores(spark, [10] * 8 + [100], "Rent") == []


def collect_daily_scores(spark, amounts_by_day):
    rows = [
        make_txn(date(2025, 1, day), amount) for day, amount in amounts_by_day.items()
    ]
    return anomalies.daily_scores(make_df(spark, rows)).orderBy("txn_date").collect()


def test_rolling_baseline_skips_days_without_transactions(spark):
    scores = collect_daily_scores(
        spark, {1: 10, 2: 12, 4: 8, 5: 11, 9: 9, 20: 30, 21: 10}
    )
    assert [row.z for row in scores[:5]] == [None] * 5
    assert [row.z for row in scores[5:]] == approx([12.649111, -0.402259], abs=1e-6)
    assert [row.txn_date.day for row in scores if row.flagged] == [20]


def test_zero_variance_baseline_flags_no_anomalies(spark):
    *_, spike = collect_daily_scores(spark, {**dict.fromkeys(range(1, 8), 0.1), 8: 500})
    assert (spike.roll_std, spike.z, spike.flagged) == (0, None, False)


def test_weekday_heatmaps_aggregate_by_mean_and_sum(spark):
    ledger = make_df(spark, [make_txn("2025-01-06", 10), make_txn("2025-01-06", 30)])
    assert collect_single_row(reports.weekday_heatmap_mean(ledger))[2:] == (
        20,
        0,
        0,
        0,
        0,
        0,
        0,
    )
    assert collect_single_row(reports.weekday_heatmap_sum(ledger))[2:] == (
        40,
        0,
        0,
        0,
        0,
        0,
        0,
    )


def test_top_vendors_breaks_ties_by_name(spark):
    ledger = make_df(
        spark, [make_txn("2025-01-01", 10, vendor=name) for name in ("B", None, "A")]
    )
    assert collect_sorted_rows(reports.top_vendors(ledger, k=1), "vendor", "label") == [
        ("A", "$10 (1 txns)")
    ]


def test_null_payment_method_is_separate_from_rollup_total(spark):
    ledger = make_df(
        spark,
        [
            make_txn("2025-01-01", 1, method="Cash"),
            make_txn("2025-01-01", 2, method=None),
        ],
    )
    groups = collect_sorted_rows(
        dashboard.monthly_by_payment(ledger), "spent", "is_all", "payment_method"
    )
    assert groups == [(1, False, "Cash"), (2, False, None), (3, True, None)]


def test_linear_trend_depends_on_month_order_unlike_range_forecast(spark):
    ledger = make_df(spark, make_monthly_txns([100, 300, 200]))
    assert collect_single_row(trends.linear_trend(ledger))[2:] == (
        50,
        150,
        50,
        "+$50/mo",
    )
    forecast_df = trends.linear_trend_forecast(ledger).filter("is_forecast")
    assert collect_sorted_rows(forecast_df, "month_index", "trend") == [
        (3, 300),
        (4, 350),
    ]
    assert collect_single_row(measures.range_forecast(ledger)).forecast == 400


def test_reports_match_on_pre_aggregated_and_raw_ledger(spark, awkward_dir):
    ledger = read_ledger(spark, awkward_dir)
    summary = summarise(ledger, *CATEGORY_MONTH, "payment_method")
    for report in (
        reports.monthly_trend,
        reports.payment_method_summary,
        measures.measure_table,
    ):
        assert collect_sorted_rows(report(summary)) == collect_sorted_rows(
            report(ledger)
        )


def test_pooled_accounts_aggregate_as_single_account(spark):
    ledger = pool_accounts(
        make_df(spark, [make_txn("2025-01-01", 4, account=n) for n in (1, 2)])
    )
    assert collect_sorted_rows(reports.category_totals(ledger), "spent", "share") == [
        (8, 1)
    ]


def evaluate_expression(spark, expression, *pairs):
    rows = [(n, money(a), money(b)) for n, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "n int, a decimal(28,2), b decimal(28,2)")
    return [value for _, value in collect_sorted_rows(df, "n", expression)]


def test_safe_divide_and_clip_lower_handle_nulls(spark):
    assert evaluate_expression(
        spark, safe_divide("a", "b"), (1, 4), (1, 0), (1, None)
    ) == [0.25, 0, 0]
    assert evaluate_expression(spark, clip_lower("a"), (-1, 0), (2, 0), (None, 0)) == [
        0,
        2,
        None,
    ]


def test_rounded_quotient_avoids_double_rounding(spark):
    pairs = [(1, 200), (-1, 200), (999_999.99, 200_000_000), (1, 0)]
    assert evaluate_expression(spark, rounded_quotient("a", "b", 2), *pairs) == [
        money(0.01),
        money(-0.01),
        0,
        None,
    ]


def test_formats_currency_and_percentage_labels(spark):
    amounts = [(1234.5, 0), (-0.75, 0), (-0.3, 0), (1235.5, 0)]
    assert evaluate_expression(spark, labels.format_currency("a"), *amounts[:2]) == [
        "$1,234.50",
        "-$0.75",
    ]
    dollars = evaluate_expression(spark, labels.format_whole_dollars("a"), *amounts)
    assert dollars == ["$1,234", "$-1", "$-0", "$1,236"]
    ratios = [(25, 2), (-1, 2000), (-1, 2001), (5, 0)]
    percentages = evaluate_expression(
        spark, labels.format_percentage("a", "b"), *ratios
    )
    assert percentages == ["1250.0%", "-0.1%", "0.0%", "0.0%"]


def test_stddev_is_numerically_stable_for_large_amounts(spark):
    base = money(10**12)
    rows = [make_txn(None, base + money(cents / 100), account=1) for cents in (1, 2, 3)]
    rows += [make_txn(None, base + money(0.07), account=2) for _ in range(7)]
    amount = F.col("amount")
    stddev = stddev_from_moments(F.count("*"), F.sum(amount), F.sum(amount * amount))
    result = collect_sorted_rows(make_df(spark, rows).groupBy("account_id").agg(stddev))
    assert result == [(1, approx(0.01, rel=1e-12)), (2, 0)]
