"""Test the seasonal forecast and overrun probability on synthetic series and holdout months."""

import random
from statistics import fmean

from pyspark.sql import functions as F
from pytest import approx

from spendloom.models.overrun import cap_overrun_probability
from spendloom.models.seasons import seasonal_forecast
from spendloom.operators.forecast import category_forecast, category_series
from spendloom.operators.measures import total_spending
from spendloom.operators.summaries import ACCOUNT_MONTH, CATEGORY_MONTH
from spendloom.queries import forecasts
from spendloom.sources.schemas import ACCOUNTS_SCHEMA
from spendloom.sources.tables import read_ledger, read_table, to_ledger
from tests.support import make_df, money, make_monthly_txns, collect_sorted_rows

# Additive spend offset per calendar month. Two full years of history give a January-March horizon.
SEASONAL_OFFSETS = [80, 0, -30, 0, 0, 40, 40, 0, 60, 0, 0, 120]


HAS_TWO_YEARS_SQL = "add_months(months[0], 23) <= element_at(months, -1)"


def make_category_series(spark, rows):
    return category_series(make_df(spark, rows))


def test_noiseless_seasonality_with_trend_is_forecast_exactly(spark):
    amounts = [100 + 2 * n + SEASONAL_OFFSETS[n % 12] for n in range(27)]
    rows = (
        seasonal_forecast(make_category_series(spark, make_monthly_txns(amounts[:24])))
        .orderBy("step")
        .collect()
    )
    for row, actual in zip(rows, amounts[24:], strict=True):
        assert row.method == "seasonal"
        assert [row.point, row.lo, row.hi] == approx([actual] * 3)


def test_seasonality_aligns_to_calendar_months_across_gaps(spark):
    amounts = [
        None if n in (4, 15, 16) else 100 + SEASONAL_OFFSETS[n % 12] for n in range(36)
    ]
    forecast_rows = (
        seasonal_forecast(make_category_series(spark, make_monthly_txns(amounts)))
        .orderBy("step")
        .collect()
    )
    assert [row.point for row in forecast_rows] == approx([180, 100, 70])


def test_short_histories_are_skipped_and_fixed_costs_stay_flat(spark):
    rows = make_monthly_txns(range(23)) + make_monthly_txns(
        range(500, 524), "Rent", account=2
    )
    forecast_df = seasonal_forecast(make_category_series(spark, rows))
    assert (
        collect_sorted_rows(forecast_df, "account_id", "method", "season", "point")
        == [(2, "flat", 0, 523)] * 3
    )


def test_unobserved_calendar_month_falls_back_to_pooled_seasonality(spark):
    rows = [
        row
        for n in range(2, 12)
        for row in make_monthly_txns([100 + s for s in SEASONAL_OFFSETS * 2], account=n)
    ]
    # Only February to December of the first and third years, so January is never observed.
    sparse_amounts = [
        100 + SEASONAL_OFFSETS[n % 12] if n % 12 and n // 12 != 1 else None
        for n in range(36)
    ]
    forecast_df = seasonal_forecast(
        make_category_series(spark, rows + make_monthly_txns(sparse_amounts))
    ).filter("account_id = 1")
    assert [row.point for row in forecast_df.orderBy("step").collect()] == approx(
        [180, 100, 70], rel=0.05
    )


def test_trend_is_not_mistaken_for_seasonality(spark):
    rng = random.Random(3)
    amounts = [
        [round(200 + 5 * n + rng.gauss(0, 25), 2) for n in range(27)]
        for _ in range(200)
    ]
    rows = [
        row
        for n, values in enumerate(amounts)
        for row in make_monthly_txns(values[:24], account=n)
    ]
    series = make_category_series(spark, rows)
    seasonal = seasonal_forecast(series).collect()
    baseline = category_forecast(series).collect()
    errors = [
        fmean(
            abs(row.point - amounts[row.account_id][23 + row.step])
            for row in predictions
        )
        for predictions in (seasonal, baseline)
    ]
    assert (
        fmean(abs(row.season) for row in seasonal) < 2 and errors[0] < 1.05 * errors[1]
    )


def test_shared_seasonality_is_detected_in_noisy_accounts(spark):
    rng = random.Random(2)
    amounts = [
        [
            round(scale * (100 + SEASONAL_OFFSETS[n % 12] + rng.gauss(0, 25)), 2)
            for n in range(27)
        ]
        for scale in range(1, 81)
    ]
    rows = [
        row
        for n, values in enumerate(amounts)
        for row in make_monthly_txns(values[:24], account=n)
    ]
    series = make_category_series(spark, rows)
    seasonal = seasonal_forecast(series).collect()
    baseline = category_forecast(series).collect()

    def get_actual(row):
        return amounts[row.account_id][23 + row.step]

    errors = [
        fmean(abs(row.point - get_actual(row)) for row in predictions)
        for predictions in (seasonal, baseline)
    ]
    assert errors[0] < 0.5 * errors[1]
    assert 0.65 < fmean(row.lo <= get_actual(row) <= row.hi for row in seasonal) < 0.9


def test_seasonal_forecast_covers_series_with_two_years_of_history(spark, data_dir):
    series = category_series(read_ledger(spark, data_dir))
    expected_df = category_forecast(series.filter(HAS_TWO_YEARS_SQL))
    actual_df = forecasts.seasonal_forecast(spark, data_dir)
    assert (
        collect_sorted_rows(actual_df, *CATEGORY_MONTH)
        == collect_sorted_rows(expected_df, *CATEGORY_MONTH)
        != []
    )
    seasonal_rows = actual_df.filter("method = 'seasonal'").collect()
    assert all(0 <= row.lo <= row.hi and row.point >= 0 for row in seasonal_rows)


def read_series_before_september(spark, data_dir):
    return category_series(
        read_ledger(spark, data_dir).filter("txn_date < '2025-09-01'")
    )


def test_seasonality_reduces_backtest_error_for_typical_accounts(spark, sample_dir):
    history_df = to_ledger(spark.read.parquet(f"{sample_dir}/ledger_history.parquet"))
    largest_account_id = (
        history_df.groupBy("account_id")
        .count()
        .orderBy(F.desc("count"))
        .first()
        .account_id
    )
    history_df = history_df.filter(F.col("account_id") != largest_account_id)
    actuals = {
        tuple(row[:3]): float(row.spent)
        for row in total_spending(history_df, CATEGORY_MONTH).collect()
    }
    errors = {seasonal_forecast: 0, category_forecast: 0}
    for cutoff in ("2024-12-01", "2025-03-01", "2025-06-01", "2025-09-01"):
        series = category_series(history_df.filter(F.col("txn_date") < cutoff)).filter(
            HAS_TWO_YEARS_SQL
        )
        for model in errors:
            points = collect_sorted_rows(model(series), *CATEGORY_MONTH, "point")
            errors[model] += fmean(
                abs(point - actuals.get(tuple(key), 0)) for *key, point in points
            )
    assert errors[seasonal_forecast] < errors[category_forecast]


def collect_overrun_probabilities(spark, rows, caps=()):
    overrun_df = cap_overrun_probability(
        make_category_series(spark, rows),
        make_df(spark, caps, ACCOUNTS_SCHEMA),
        horizon=1,
    )
    return [
        probability
        for _, probability in collect_sorted_rows(
            overrun_df, "account_id", "overrun_probability"
        )
    ]


def test_overrun_probability_reflects_latest_rent(spark):
    raised_rent = [800] * 9 + [2500] * 3
    lowered_rent = [2500] * 9 + [800] * 3
    probabilities = collect_overrun_probabilities(
        spark,
        make_monthly_txns(raised_rent, "Rent")
        + make_monthly_txns(lowered_rent, "Rent", account=2),
    )
    assert probabilities[0] > 0.8 and probabilities[1] < 0.2


def test_single_month_overrun_probability_depends_on_distance_to_cap(spark):
    far_below_cap, near_cap = collect_overrun_probabilities(
        spark, make_monthly_txns([10]) + make_monthly_txns([2199], account=2)
    )
    assert far_below_cap < 0.02 and near_cap == approx(0.5, abs=0.1)


def test_negatively_correlated_categories_reduce_overrun_probability(spark):
    deviations = [50, -50, -40, 40] * 3
    rows = [
        row
        for account, sign in ((1, -1), (2, 1))
        for category, direction in (("A", 1), ("B", sign))
        for row in make_monthly_txns(
            [100 + direction * deviation for deviation in deviations],
            category,
            account=account,
        )
    ]
    caps = [{"account_id": n, "monthly_cap": money(230)} for n in (1, 2)]
    anticorrelated, correlated = collect_overrun_probabilities(spark, rows, caps)
    assert anticorrelated < 0.15 and correlated > 2 * anticorrelated


def test_overrun_probability_beats_binary_and_base_rate_baselines_on_holdout(
    spark, sample_dir
):
    accounts_df = read_table(spark, sample_dir, "accounts")
    actuals_df = total_spending(read_ledger(spark, sample_dir), ACCOUNT_MONTH)
    overrun_df = cap_overrun_probability(
        read_series_before_september(spark, sample_dir), accounts_df
    )
    rows = overrun_df.join(actuals_df, [*ACCOUNT_MONTH]).collect()

    def brier_score(predict):
        return fmean(
            (predict(row) - (row.spent > row.monthly_cap)) ** 2 for row in rows
        )

    assert len(rows) > 200
    binary_score = brier_score(lambda row: row.point > row.monthly_cap)
    base_rate = fmean(row.spent > row.monthly_cap for row in rows)
    base_rate_score = brier_score(lambda row: base_rate)
    assert brier_score(lambda row: row.overrun_probability) < 0.9 * min(
        binary_score, base_rate_score
    )
