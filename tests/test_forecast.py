"""Test category forecasts against a single-series reference implementation."""

from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pytest import approx

from spendloom.operators import forecast
from spendloom.policy import FIXED_COSTS
from spendloom.queries import forecasts
from spendloom.sources.tables import read_ledger
from tests.support import (
    make_df,
    month,
    make_monthly_txns,
    collect_single_row,
    read_stored_rows,
    filter_usable_rows,
)

SMOOTHING_GRID = [step / 10 for step in range(11)]


def reference_holt_smoothing(values, alpha, beta, level, trend):
    errors = []
    for value in values:
        error = value - level - trend
        errors.append(error)
        level = level + trend + alpha * error
        trend = trend + alpha * beta * error
    return np.array(errors), level, trend


def smooth_with_optimal_init(values, alpha, beta, with_trend=True):
    """Run Holt smoothing from the least-squares initial level and trend."""
    values, zeros = [float(value) for value in values], [0.0] * len(values)
    basis_states = [(1, 0), (0, 1)] if with_trend else [(1, 0)]
    design = np.column_stack(
        [
            reference_holt_smoothing(zeros, alpha, beta, *state)[0]
            for state in basis_states
        ]
    )
    initial_state = np.linalg.lstsq(
        design, -reference_holt_smoothing(values, alpha, beta, 0, 0)[0]
    )[0]
    return reference_holt_smoothing(
        values, alpha, beta, initial_state[0], initial_state[1] if with_trend else 0
    )


def squared(run):
    return float((run[0] ** 2).sum())


def approx_at_scale(value, values):
    """Return an ``approx`` matcher whose tolerance scales with the magnitude of the series."""
    return approx(value, abs=1e-6 + 1e-12 * float(max(map(abs, values))))


def months_after(day, step):
    return month((day.year - 2024) * 12 + day.month - 1 + step)


def is_modelled(category, values):
    return category not in FIXED_COSTS and len(set(values)) > 2


def assert_band_matches_quantiles(row, values):
    """Assert that each interval bound is within five percentage points of its quantile.

    Return the point forecast before it is clipped at zero.
    """
    errors, level, trend = smooth_with_optimal_init(values, row.alpha, row.beta)
    point = level + row.step * trend
    outcomes = np.maximum(0, point + errors[1:])
    for bound, quantile in ((row.lo, 0.1), (row.hi, 0.9)):
        low, high = np.quantile(
            outcomes, [quantile - 0.05, quantile + 0.05], method="inverted_cdf"
        )
        assert low - 1e-6 <= bound <= high + 1e-6
    return point


@pytest.fixture(scope="module")
def series(data_dir):
    """Return (months, values) keyed by account and category."""
    totals = defaultdict(lambda: defaultdict(Decimal))
    months = defaultdict(set)
    for row in filter_usable_rows(read_stored_rows(data_dir)):
        month_start = row["txn_date"].replace(day=1)
        totals[row["account_id"], row["category"]][month_start] += row["amount"]
        months[row["account_id"]].add(month_start)
    sorted_months = {
        account: sorted(month_starts) for account, month_starts in months.items()
    }
    return {
        key: (sorted_months[key[0]], [by_month[m] for m in sorted_months[key[0]]])
        for key, by_month in totals.items()
    }


@pytest.fixture(scope="module")
def modelled(series):
    return {
        key: entry for key, entry in series.items() if is_modelled(key[1], entry[1])
    }


@pytest.fixture(scope="module")
def forecast_rows(spark, data_dir):
    return forecasts.spending_forecast(spark, data_dir).collect()


def sorted_series_keys(rows, *extra_cols):
    return sorted(
        (row.account_id, row.category, *(row[name] for name in extra_cols))
        for row in rows
    )


def with_forecast_steps(keys):
    return sorted((*key, step) for key in keys for step in (1, 2, 3))


def test_holt_fit_minimises_sse_over_grid(spark, data_dir, modelled):
    fits = forecasts.holt_fit(spark, data_dir).collect()
    assert sorted_series_keys(fits) == sorted(modelled)
    for fit in fits:
        values = [float(value) for value in modelled[fit.account_id, fit.category][1]]
        run = reference_holt_smoothing(
            values, fit.alpha, fit.beta, fit.level0, fit.trend0
        )
        assert 0 <= fit.beta <= fit.alpha <= 1 and fit.months == len(values)
        assert (fit.sse, fit.final_level, fit.final_trend) == approx(
            (squared(run), *run[1:]), rel=1e-9, abs=1e-7
        )
        min_sse = min(
            squared(smooth_with_optimal_init(values, a, b))
            for a in SMOOTHING_GRID
            for b in SMOOTHING_GRID
            if b <= a
        )
        assert fit.sse == approx(min_sse, rel=1e-8, abs=1e-7)


def test_ses_forecast_minimises_sse_over_grid(spark, data_dir, modelled):
    rows = forecasts.ses_forecast(spark, data_dir).collect()
    assert sorted_series_keys(rows, "step") == with_forecast_steps(modelled)
    for row in rows:
        months, values = modelled[row.account_id, row.category]
        run = reference_holt_smoothing(map(float, values), row.alpha, 0, row.level0, 0)
        assert (row.sse, row.point) == approx(
            (squared(run), max(run[1], 0)), rel=1e-9, abs=1e-7
        )
        assert row.month_start == months_after(months[-1], row.step)
        if row.step == 1:
            min_sse = min(
                squared(smooth_with_optimal_init(values, alpha, 0, with_trend=False))
                for alpha in SMOOTHING_GRID
            )
            assert row.sse == approx(min_sse, rel=1e-8)


def test_residuals_match_reference_for_fitted_parameters(spark, data_dir, modelled):
    rows_by_series = defaultdict(list)
    for row in (
        forecasts.forecast_residuals(spark, data_dir).orderBy("month_start").collect()
    ):
        rows_by_series[row.account_id, row.category].append(row)
    assert rows_by_series.keys() == modelled.keys()
    for key, rows in rows_by_series.items():
        months, values = modelled[key]
        errors = smooth_with_optimal_init(values, rows[0].alpha, rows[0].beta)[0]
        assert [(row.month_start, row.actual) for row in rows] == list(
            zip(months, values)
        )[1:]
        assert [row.residual for row in rows] == approx_at_scale(errors[1:], values)
        assert [row.fitted for row in rows] == approx_at_scale(
            (np.array(values, float) - errors)[1:], values
        )


def test_bootstrap_intervals_match_quantiles(spark, data_dir, modelled):
    rows = forecasts.bootstrap_intervals(spark, data_dir).collect()
    assert sorted_series_keys(rows, "step") == with_forecast_steps(modelled)
    for row in rows:
        values = modelled[row.account_id, row.category][1]
        assert row.raw_point == approx_at_scale(
            assert_band_matches_quantiles(row, values), values
        )
        assert row.residuals == len(values) - 1


def test_holdout_months_do_not_leak_into_forecast(spark, data_dir, series):
    eligible_keys = [
        k for k, (_, v) in series.items() if len(v) >= 9 and is_modelled(k[1], v[:-3])
    ]
    rows = forecasts.forecast_interval_coverage(spark, data_dir).collect()
    assert eligible_keys and sorted_series_keys(rows, "step") == with_forecast_steps(
        eligible_keys
    )
    for row in rows:
        months, values = series[row.account_id, row.category]
        assert (row.month_start, row.actual) == (
            months[row.step - 4],
            values[row.step - 4],
        )
        assert row.point == approx_at_scale(
            max(assert_band_matches_quantiles(row, values[:-3]), 0), values
        )
        assert row.covered == (row.lo <= float(row.actual) <= row.hi)


def test_category_forecasts_and_totals_match_reference(forecast_rows, series):
    category_rows = [row for row in forecast_rows if row.method != "total"]
    assert sorted_series_keys(category_rows, "step") == with_forecast_steps(series)
    expected_totals = defaultdict(lambda: np.zeros(3))
    for row in category_rows:
        months, values = series[row.account_id, row.category]
        assert row.month_start == months_after(months[-1], row.step)
        if is_modelled(row.category, values):
            assert row.method == "holt"
            assert row.point == approx_at_scale(
                max(assert_band_matches_quantiles(row, values), 0), values
            )
        else:
            assert (row.method, row.alpha, row.beta) == ("flat", None, None)
            assert row.point == row.lo == row.hi == float(values[-1])
        expected_totals[row.account_id, row.step, row.month_start] += (
            row.point,
            row.lo,
            row.hi,
        )
    total_rows = [row for row in forecast_rows if row.method == "total"]
    assert len(total_rows) == len(expected_totals)
    for row in total_rows:
        assert (row.category, row.alpha, row.beta) == (None, None, None)
        expected = expected_totals[row.account_id, row.step, row.month_start]
        assert [row.point, row.lo, row.hi] == approx(expected, rel=1e-12, abs=1e-9)


def test_composition_stacks_category_forecasts(spark, data_dir, forecast_rows):
    points = {(r.account_id, r.category, r.step): r.point for r in forecast_rows}
    stacks = defaultdict(list)
    for row in forecasts.forecast_composition(spark, data_dir).collect():
        category_points = [
            points[row.account_id, row.category, step] for step in (1, 2, 3)
        ]
        assert row.point == category_points[
            row.step - 1
        ] and row.horizon_total == approx(sum(category_points))
        stacks[row.account_id, row.step].append(row)
    assert sum(map(len, stacks.values())) + len(stacks) == len(points)
    for (account, step), rows in stacks.items():
        running_total = 0
        for rank, row in enumerate(
            sorted(rows, key=lambda r: (-r.horizon_total, r.category)), 1
        ):
            assert row.stack_rank == rank and row.stack_base == approx(running_total)
            running_total += row.point
        assert running_total == approx(points[account, None, step], abs=1e-9)


def test_forecast_vs_cap_flags_actual_and_forecast_overruns(
    spark, data_dir, forecast_rows, series
):
    caps = {
        row["account_id"]: row["monthly_cap"]
        for row in read_stored_rows(data_dir, "accounts")
    }
    forecast_totals = {
        (r.account_id, r.month_start): r for r in forecast_rows if r.method == "total"
    }
    actual_totals = defaultdict(Decimal)
    for (account, _), entry in series.items():
        for month_start, value in zip(*entry):
            actual_totals[account, month_start] += value
    rows = forecasts.forecast_vs_cap(spark, data_dir).collect()
    assert sorted((row.account_id, row.month_start) for row in rows) == sorted(
        [*actual_totals, *forecast_totals]
    )
    for row in rows:
        key = (row.account_id, row.month_start)
        cap = caps.get(row.account_id)
        assert row.monthly_cap == (2200 if cap is None else cap)
        assert row.is_forecast == (
            key in forecast_totals
        ) and row.spent == actual_totals.get(key)
        if row.is_forecast:
            assert (row.point, row.lo, row.hi) == forecast_totals[key][-3:]
            assert row.over_cap == (row.point > float(row.monthly_cap))
        else:
            assert (row.point, row.lo, row.hi) == (None, None, None)
            assert row.over_cap == (row.spent > row.monthly_cap)


def test_pooled_forecast_minimises_sse_over_hundredths_grid(spark):
    values = [5, 9, 20, 26, 41, 40, 44, 37, 31, 20, 18, 19, 21, 23]
    rows = make_monthly_txns([value - 4 for value in values]) + make_monthly_txns(
        [4] * len(values), account=2
    )
    forecast_df = forecast.pooled_forecast(
        make_df(spark, rows + make_monthly_txns([70] * len(values), "Rent"))
    )
    rent, food, total = forecast_df.filter("step = 2").orderBy("method").collect()
    best_run = min(
        (
            smooth_with_optimal_init(values, a / 100, b / 100)
            for a in range(101)
            for b in range(a + 1)
        ),
        key=squared,
    )
    assert squared(smooth_with_optimal_init(values, food.alpha, food.beta)) == approx(
        squared(best_run)
    )
    assert (rent.point, food.point) == approx((70, best_run[1] + 2 * best_run[2]))
    assert total[-3:] == approx([70 + estimate for estimate in food[-3:]])
    assert (total.category, total.alpha, total.month_start) == (
        None,
        None,
        month(len(values) + 1),
    )


def test_forecast_is_independent_of_other_accounts_and_partitioning(spark, awkward_dir):
    ledger = read_ledger(spark, awkward_dir)
    all_forecasts = forecast.category_forecast(
        forecast.category_series(ledger)
    ).collect()
    account_df = ledger.filter("account_id = 2").repartition(5)
    account_forecasts = forecast.category_forecast(
        forecast.category_series(account_df)
    ).collect()
    assert account_forecasts and sorted(account_forecasts) == sorted(
        row for row in all_forecasts if row.account_id == 2
    )


def collect_forecast(spark, rows):
    series = forecast.category_series(make_df(spark, rows))
    return forecast.category_forecast(series).orderBy("category", "step").collect()


def test_upward_trend_is_extrapolated(spark):
    rows = collect_forecast(spark, make_monthly_txns([10, 14, 15, 21, 22, 27]))
    assert [row.point for row in rows] == approx([29.666667, 32.952381, 36.238095])
    assert (rows[0].alpha, rows[0].beta) == (0, 0)


def test_downward_trend_is_clipped_at_zero(spark):
    rows = collect_forecast(spark, make_monthly_txns([50, 40, 30, 20, 10]))
    assert [row.point for row in rows] == approx([0, 0, 0], abs=1e-9)


def test_fixed_cost_missing_in_last_month_is_forecast_as_zero(spark):
    rows = collect_forecast(
        spark, make_monthly_txns([5, 5, 5]) + make_monthly_txns([800, 810], "Rent")
    )
    assert [(row.method, row.point, row.lo, row.hi) for row in rows[3:]] == [
        ("flat", 0, 0, 0)
    ] * 3


def test_finer_grid_reduces_sse(spark):
    values = [5, 9, 20, 26, 41, 40, 44, 37, 31, 20, 18, 9, 11, 3]
    series = forecast.category_series(make_df(spark, make_monthly_txns(values)))
    coarse_sse, fine_sse = (
        collect_single_row(forecast.holt_fit(series, steps)).sse for steps in (10, 100)
    )
    assert 0.95 * coarse_sse < fine_sse < coarse_sse


def test_bootstrap_intervals_match_explicit_resampling(spark):
    series = forecast.category_series(
        make_df(spark, make_monthly_txns([(7 * n * n) % 53 for n in range(21)]))
    )
    bootstrap = forecast.BootstrapConfig(level=0.5, draws=40, seed=3)
    residuals = np.sort(
        [row.residual for row in forecast.forecast_residuals(series).collect()]
    )
    sample_indices = (np.random.default_rng(3).random((3, 40)) * len(residuals)).astype(
        int
    )
    for row in forecast.bootstrap_intervals(series, bootstrap=bootstrap).collect():
        draws = np.maximum(0, row.raw_point + residuals[sample_indices[row.step - 1]])
        assert [row.lo, row.hi] == approx(
            np.quantile(draws, [0.25, 0.75], method="inverted_cdf")
        )
