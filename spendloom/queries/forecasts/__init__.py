"""Monthly spend forecasts, prediction intervals and backtests."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.jobs import analytics
from spendloom.models import overrun, seasons
from spendloom.operators import forecast, measures, trends
from spendloom.sources.storage import new_work_folder
from spendloom.sources.tables import read_ledger, read_table


def _read_category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.category_series(read_ledger(spark, data_dir))


def range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each account's spend as its monthly maximum plus its monthly range per step."""
    return measures.range_forecast(read_ledger(spark, data_dir))


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slope of each account's monthly spend, with a chart label."""
    return trends.linear_trend(read_ledger(spark, data_dir))


def linear_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each account's monthly spend and extrapolate it by two months."""
    return trends.linear_trend_forecast(read_ledger(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest four closed-form methods on one-month-ahead forecasts for each account."""
    return trends.forecast_backtest(read_ledger(spark, data_dir))


def month_category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled monthly series per category, each assigned a flat or fitted forecast."""
    return forecast.month_category_series(read_ledger(spark, data_dir))


def holt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Holt's linear-trend model to each variable-cost series."""
    return forecast.holt_fit(_read_category_series(spark, data_dir))


def ses_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of each variable-cost series with simple exponential smoothing."""
    return forecast.ses_forecast(_read_category_series(spark, data_dir))


def forecast_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-step-ahead fitted values and residuals of each Holt model."""
    return forecast.forecast_residuals(_read_category_series(spark, data_dir))


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap an 80% prediction interval for each Holt forecast from 2,000 residual samples."""
    return forecast.bootstrap_intervals(_read_category_series(spark, data_dir))


def forecast_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by forecast spend and stack them for each forecast month."""
    return forecast.forecast_composition(
        forecast.category_forecast(_read_category_series(spark, data_dir))
    )


def forecast_vs_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's monthly history and three-month total forecast with its cap."""
    accounts = read_table(spark, data_dir, "accounts")
    return forecast.forecast_vs_cap(read_ledger(spark, data_dir), accounts)


def forecast_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Holt forecasts and prediction intervals with actuals for three holdout months."""
    return forecast.interval_coverage(_read_category_series(spark, data_dir))


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category forecasts and intervals with yearly seasonality, given two years of data."""
    return seasons.seasonal_forecast(_read_category_series(spark, data_dir))


def cap_overrun_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of exceeding the account's cap in each of the next three months."""
    accounts = read_table(spark, data_dir, "accounts")
    return overrun.cap_overrun_probability(
        _read_category_series(spark, data_dir), accounts
    )


def pooled_spending_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months for all accounts pooled, fitting smoothing weights in steps of 0.01."""
    return forecast.pooled_forecast(read_ledger(spark, data_dir))


def spending_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return three-month forecasts with intervals, per category and in total."""
    output_dir = new_work_folder(spark, "forecast")
    tables = analytics.spending_forecast(read_ledger(spark, data_dir), output_dir)
    totals = tables["total_forecasts"]
    return tables["category_forecasts"].unionByName(totals, allowMissingColumns=True)
