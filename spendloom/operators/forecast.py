"""Per-category forecasts with prediction intervals.

A series is one account's monthly spend in one category, zero-filled for months in which the
account spent only in other categories. Spark aggregates the ledger into one short array per
series, bounded by the number of calendar months, and fits all series in parallel.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.money import clip_lower, coalesce_zero, deterministic_sum
from spendloom.models.smoothing import fit_smoothing
from spendloom.operators.budgets import with_monthly_cap
from spendloom.operators.ledger import is_fixed_cost, pool_accounts
from spendloom.operators.periods import expand_future_months
from spendloom.operators.summaries import (
    ACCOUNT,
    ACCOUNT_CATEGORY,
    ACCOUNT_MONTH,
    CATEGORY_MONTH,
    summarise,
)
from spendloom.plans.groups import pivot_to_axis, get_cell_value
from spendloom.plans.lineage import materialize
from spendloom.policy import (
    BAND_DRAWS,
    BAND_LEVEL,
    BAND_SEED,
    FIXED_COSTS,
    FORECAST_MONTHS,
    GRID_STEPS,
)

FLAT, HOLT, TOTAL = "flat", "holt", "total"

_FORECAST_KEY = (*ACCOUNT_CATEGORY, "step", "month_start")


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for bootstrapping prediction intervals from model residuals.

    Each draw is a position between 0 and 1 in the sorted residuals, and all series share the same
    seeded positions, so an interval depends only on its own series. A quantile of the draws is
    the residual at that quantile of the positions, which avoids exploding the draws into rows.
    """

    level: float = BAND_LEVEL
    draws: int = BAND_DRAWS
    seed: int = BAND_SEED

    def __post_init__(self):
        if not 0 < self.level < 1 or self.draws < 1:
            raise ValueError(
                "a band needs a level between 0 and 1 and at least one draw"
            )

    def shocks(
        self, residuals: Column, step: Column, horizon: int
    ) -> tuple[Column, Column]:
        """Return the lower and upper bootstrapped residual quantiles for each forecast step."""
        positions = np.random.default_rng(self.seed).random((horizon, self.draws))
        positions.sort(axis=1)
        sorted_residuals = F.sort_array(residuals)

        def get_quantile(quantile: float) -> Column:
            step_positions = positions[:, math.ceil(quantile * self.draws) - 1].tolist()
            index = F.floor(
                F.element_at(F.lit(step_positions), step) * F.size(residuals)
            )
            return F.get(sorted_residuals, index.cast("int"))

        return get_quantile((1 - self.level) / 2), get_quantile((1 + self.level) / 2)


def forecast_method(fixed: Sequence[str] = FIXED_COSTS) -> Column:
    """Select ``flat`` for fixed costs or series with at most two distinct values, else ``holt``."""
    is_low_cardinality = F.size(F.array_distinct("spent")) <= 2
    return F.when(is_fixed_cost(fixed) | is_low_cardinality, FLAT).otherwise(HOLT)


def category_series(source: DataFrame, fixed: Sequence[str] = FIXED_COSTS) -> DataFrame:
    """Return one row per series with ``months`` and ``spent`` arrays and a forecast ``method``."""
    monthly_df = summarise(source, *CATEGORY_MONTH)
    series = pivot_to_axis(
        monthly_df, ACCOUNT, ACCOUNT_CATEGORY, "month_start", ["spent"]
    ).select(
        *ACCOUNT_CATEGORY,
        F.col("month_start").alias("months"),
        F.transform("month_start", lambda month: get_cell_value(month, "spent")).alias(
            "spent"
        ),
    )
    return series.withColumn("method", forecast_method(fixed))


def month_category_series(
    source: DataFrame, fixed: Sequence[str] = FIXED_COSTS
) -> DataFrame:
    """Return the series in long format, with one row per series and month."""
    exploded_months = F.posexplode(F.arrays_zip("months", "spent")).alias(
        "month_index", "cell"
    )
    return (
        category_series(source, fixed)
        .select(*ACCOUNT_CATEGORY, "method", exploded_months)
        .select(
            *ACCOUNT_CATEGORY,
            F.col("cell.months").alias("month_start"),
            "month_index",
            "cell.spent",
            "method",
        )
    )


def fit_series(
    series: DataFrame, with_trend: bool = True, grid_steps: int = GRID_STEPS
) -> DataFrame:
    """Add each series' fitted model parameters and ``residuals``, all null for flat series.

    Residuals start from the second month, because the first month's error reflects the fitted
    initial state more than forecast accuracy.
    """
    values = F.when(F.col("method") != FLAT, F.col("spent").cast("array<double>"))
    fitted_df = series.withColumn("fit", fit_smoothing(values, with_trend, grid_steps))
    return fitted_df.select(*series.columns, "fit.*")


def project_forecast(
    fitted_df: DataFrame,
    horizon: int = FORECAST_MONTHS,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    shift: Column | float = 0.0,
) -> DataFrame:
    """Return one row per fitted series and future month, with ``point``, ``lo`` and ``hi``.

    Uncentred residuals are added to the unclipped ``raw_point`` and do not accumulate across
    steps, so intervals do not widen with the horizon and may exclude the point forecast. Flat
    series repeat their last value with a zero-width interval. ``shift`` is added to the projected
    trend and may reference ``month_start``.
    """
    step = F.col("step")
    raw_point = F.col("raw_point")
    future_df = expand_future_months(
        fitted_df, F.element_at("months", -1), horizon
    ).withColumn(
        "raw_point", F.col("final_level") + step * F.col("final_trend") + shift
    )
    lo_offset, hi_offset = bootstrap.shocks(F.col("residuals"), step, horizon)
    flat_forecast = F.when(
        F.col("method") == FLAT, F.element_at("spent", -1).cast("double")
    )
    estimates = {
        "point": raw_point,
        "lo": raw_point + lo_offset,
        "hi": raw_point + hi_offset,
    }
    return future_df.withColumns(
        {
            name: flat_forecast.otherwise(clip_lower(value))
            for name, value in estimates.items()
        }
    )


def _filter_holt_series(series: DataFrame) -> DataFrame:
    return series.filter(F.col("method") == HOLT)


def holt_fit(series: DataFrame, grid_steps: int = GRID_STEPS) -> DataFrame:
    """Return the smoothing parameters, initial and final state, and SSE of each Holt series."""
    return fit_series(_filter_holt_series(series), grid_steps=grid_steps).select(
        *ACCOUNT_CATEGORY,
        F.size("months").alias("months"),
        "alpha",
        "beta",
        "level0",
        "trend0",
        "final_level",
        "final_trend",
        "sse",
    )


def ses_forecast(
    series: DataFrame, horizon: int = FORECAST_MONTHS, grid_steps: int = GRID_STEPS
) -> DataFrame:
    """Forecast with simple exponential smoothing, a conservative alternative with no trend."""
    forecast_df = project_forecast(
        fit_series(
            _filter_holt_series(series), with_trend=False, grid_steps=grid_steps
        ),
        horizon,
    )
    return forecast_df.select(*_FORECAST_KEY, "alpha", "level0", "sse", "point")


def forecast_residuals(series: DataFrame) -> DataFrame:
    """Return one-step fitted values and residuals of each Holt series, from its second month."""
    length = F.size("residuals")
    months = F.arrays_zip(
        F.slice("months", 2, length), F.slice("spent", 2, length), "residuals"
    )
    residuals_df = fit_series(_filter_holt_series(series)).select(
        *ACCOUNT_CATEGORY,
        "alpha",
        "beta",
        F.inline(months).alias("month_start", "actual", "residual"),
    )
    fitted = (F.col("actual") - F.col("residual")).alias("fitted")
    return residuals_df.select(
        *CATEGORY_MONTH, "actual", "alpha", "beta", fitted, "residual"
    )


def bootstrap_intervals(
    series: DataFrame,
    horizon: int = FORECAST_MONTHS,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return the prediction interval for each Holt series and forecast step."""
    return project_forecast(
        fit_series(_filter_holt_series(series)), horizon, bootstrap
    ).select(
        *ACCOUNT_CATEGORY,
        "step",
        F.size("residuals").alias("residuals"),
        "alpha",
        "beta",
        "raw_point",
        "lo",
        "hi",
    )


def category_forecast(
    series: DataFrame,
    horizon: int = FORECAST_MONTHS,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    grid_steps: int = GRID_STEPS,
) -> DataFrame:
    """Return each series' point forecasts and intervals beyond the account's last month.

    Smoothing parameters are grid-searched in increments of 1/``grid_steps``, so the cost is
    quadratic in ``grid_steps``.
    """
    forecast_df = project_forecast(
        fit_series(series, grid_steps=grid_steps), horizon, bootstrap
    )
    return forecast_df.select(
        *_FORECAST_KEY, "method", "alpha", "beta", "point", "lo", "hi"
    )


def total_forecast(forecast: DataFrame) -> DataFrame:
    """Sum the category forecasts per account and month.

    Summing the bounds assumes perfectly correlated errors across categories, so the interval is
    approximate and its coverage is unknown. ``cap_overrun_probability`` resamples the total itself.
    """
    return forecast.groupBy(*ACCOUNT, "step", "month_start").agg(
        F.lit(TOTAL).alias("method"),
        *(deterministic_sum(name).alias(name) for name in ("point", "lo", "hi")),
    )


def pooled_forecast(
    ledger: DataFrame,
    horizon: int = FORECAST_MONTHS,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    grid_steps: int = 100,
) -> DataFrame:
    """Forecast all accounts as a single ledger, per category and in total.

    Pooling leaves few series, so a fine parameter grid is affordable.
    """
    series = category_series(pool_accounts(ledger))
    category_df = materialize(category_forecast(series, horizon, bootstrap, grid_steps))
    combined_df = category_df.unionByName(
        total_forecast(category_df), allowMissingColumns=True
    )
    return combined_df.drop(*ACCOUNT)


def forecast_composition(forecast: DataFrame) -> DataFrame:
    """Rank categories by total forecast over the horizon and add monthly stacking offsets."""
    horizon_window = (
        Window.partitionBy(*ACCOUNT_CATEGORY)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    stack_window = Window.partitionBy(*ACCOUNT, "step").orderBy(
        F.desc("horizon_total"), "category"
    )
    stack_offset = F.sum("point").over(
        stack_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return forecast.select(
        *_FORECAST_KEY,
        "point",
        F.sum("point").over(horizon_window).alias("horizon_total"),
    ).withColumns(
        {
            "stack_rank": F.row_number().over(stack_window),
            "stack_base": coalesce_zero(stack_offset),
        }
    )


def forecast_vs_cap(
    source: DataFrame,
    accounts: DataFrame,
    horizon: int = FORECAST_MONTHS,
    fixed: Sequence[str] = FIXED_COSTS,
) -> DataFrame:
    """Compare each account's historical and forecast monthly spend with its overall cap."""
    summary_df = summarise(source, *CATEGORY_MONTH)
    history_df = summarise(summary_df, *ACCOUNT_MONTH).select(
        *ACCOUNT_MONTH, F.lit(False).alias("is_forecast"), "spent"
    )
    future_df = total_forecast(
        category_forecast(category_series(summary_df, fixed), horizon)
    ).select(*ACCOUNT_MONTH, F.lit(True).alias("is_forecast"), "point", "lo", "hi")
    monthly_df = with_monthly_cap(
        history_df.unionByName(future_df, allowMissingColumns=True), accounts
    )
    cap = F.col("monthly_cap")
    return monthly_df.withColumn(
        "over_cap", F.coalesce(F.col("spent") > cap, F.col("point") > cap)
    )


def interval_coverage(
    series: DataFrame,
    holdout: int = FORECAST_MONTHS,
    min_history: int = 6,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Backtest point forecasts and intervals against actuals for the last ``holdout`` months."""
    train_size = F.size("spent") - holdout
    train_df = (
        _filter_holt_series(series)
        .filter(train_size >= min_history)
        .withColumns(
            {
                "held_out": F.slice(F.arrays_zip("months", "spent"), -holdout, holdout),
                "spent": F.slice("spent", 1, F.greatest(train_size, F.lit(0))),
            }
        )
        .withColumn("method", forecast_method(fixed=()))
    )
    actual = F.element_at("held_out", F.col("step"))
    return project_forecast(
        fit_series(_filter_holt_series(train_df)), holdout, bootstrap
    ).select(
        *ACCOUNT_CATEGORY,
        "step",
        actual["months"].alias("month_start"),
        actual["spent"].alias("actual"),
        "alpha",
        "beta",
        "point",
        "lo",
        "hi",
        actual["spent"]
        .cast("double")
        .between(F.col("lo"), F.col("hi"))
        .alias("covered"),
    )
