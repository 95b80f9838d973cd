"""Linear trend forecasts of each account's monthly spend, and backtests of simple forecast methods.

Months with no rows are skipped; the remaining months are indexed chronologically from 0.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from spendloom.functions.labels import format_monthly_slope
from spendloom.functions.money import difference, safe_divide
from spendloom.operators.periods import month_index_within
from spendloom.operators.summaries import ACCOUNT, ACCOUNT_MONTH, summarise


def _index_monthly_spend(source: DataFrame) -> DataFrame:
    monthly_totals = summarise(source, *ACCOUNT_MONTH)
    return monthly_totals.select(
        *ACCOUNT_MONTH, "spent", month_index_within().alias("month_index")
    )


def _month_window_up_to(frame_end: int) -> WindowSpec:
    window = Window.partitionBy(*ACCOUNT).orderBy("month_start")
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _fit_least_squares(window: WindowSpec) -> dict[str, Column]:
    """Return the least-squares slope and intercept over ``window``; null for a single month."""
    return {
        "slope": F.regr_slope("spent", "month_index").over(window),
        "intercept": F.regr_intercept("spent", "month_index").over(window),
    }


def _predict_linear(month_index: Column) -> Column:
    return F.col("intercept") + F.col("slope") * month_index


def _fit_monthly_trend(source: DataFrame) -> DataFrame:
    full_window = _month_window_up_to(Window.unboundedFollowing)
    fitted = _index_monthly_spend(source).withColumns(
        {
            **_fit_least_squares(full_window),
            "months": F.count("*").over(full_window).cast("int"),
            "first_spent": F.first("spent").over(full_window),
        }
    )
    return fitted.withColumns(
        {
            "slope_pct": safe_divide(F.col("slope") * 100, "first_spent", None),
            "is_last": F.col("month_index") == F.col("months") - 1,
        }
    )


def linear_trend(source: DataFrame) -> DataFrame:
    """Fit each account's trend, with the slope also as a label and a percentage of first-month spend."""
    label = format_monthly_slope(F.round("slope", 6)).alias("slope_label")
    trends = _fit_monthly_trend(source).filter("is_last")
    return trends.select(*ACCOUNT, "months", "slope", "intercept", "slope_pct", label)


def linear_trend_forecast(source: DataFrame, horizon: int = 2) -> DataFrame:
    """Return the trend for observed months and the next ``horizon`` months. It may be negative."""
    forecast_steps = F.sequence(
        F.lit(0), F.when(F.col("is_last"), horizon).otherwise(0)
    )
    step = F.col("step")
    month_index = F.col("month_index") + step
    return (
        _fit_monthly_trend(source)
        .withColumn("step", F.explode(forecast_steps))
        .select(
            *ACCOUNT,
            F.add_months("month_start", step).alias("month_start"),
            month_index.alias("month_index"),
            (step > 0).alias("is_forecast"),
            F.when(step == 0, F.col("spent")).alias("spent"),
            _predict_linear(month_index).alias("trend"),
            "slope",
            "intercept",
            "slope_pct",
        )
    )


def forecast_backtest(source: DataFrame, min_history: int = 3) -> DataFrame:
    """Return the MAE and bias of four closed-form methods, predicting each month from prior ones only."""
    prior_window = _month_window_up_to(-1)
    num_prior_months = F.col("month_index")
    history = _index_monthly_spend(source).withColumns(
        {
            **_fit_least_squares(prior_window),
            "latest": F.last("spent").over(prior_window),
            "summed": F.sum("spent").over(prior_window),
            "least": F.min("spent").over(prior_window),
            "most": F.max("spent").over(prior_window),
        }
    )
    forecasts = {
        "last": F.col("latest").cast("double"),
        "burn_rate": safe_divide("summed", num_prior_months),
        "line": _predict_linear(num_prior_months),
        "range": F.col("most")
        + safe_divide(difference("most", "least"), num_prior_months - 1),
    }
    errors = (
        history.filter(num_prior_months >= min_history)
        .select(
            *ACCOUNT,
            *(
                (forecast - F.col("spent")).alias(name)
                for name, forecast in forecasts.items()
            ),
        )
        .unpivot([*ACCOUNT], list(forecasts), "method", "error")
    )
    return errors.groupBy(*ACCOUNT, "method").agg(
        F.count("*").cast("int").alias("tests"),
        F.avg(F.abs("error")).alias("mae"),
        F.avg("error").alias("bias"),
    )
