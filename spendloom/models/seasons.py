"""Category forecasts with yearly seasonality, for accounts with at least two years of history.

Two years give only two observations per calendar month, too few to separate seasonality from
noise. Each series therefore uses its category's seasonality across all accounts as a prior, and
moves towards its own estimate to the extent that it repeats from year to year. The series is
deseasonalised, fitted with Holt's linear trend, and reseasonalised for each forecast month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.money import (
    clip_lower,
    coalesce_zero,
    deterministic_sum,
    safe_divide,
)
from spendloom.operators.forecast import (
    FLAT,
    HOLT,
    BootstrapConfig,
    fit_series,
    project_forecast,
)
from spendloom.operators.summaries import ACCOUNT_CATEGORY
from spendloom.plans.lineage import materialize
from spendloom.plans.lookup import attach
from spendloom.policy import FORECAST_MONTHS

SEASONAL = "seasonal"

# Minimum calendar months an account must span, from its first active month to its last.
MIN_HISTORY_MONTHS = 24

# Minimum year-over-year repeat observations needed to separate trend from seasonality.
_MIN_REPEATS = 6

# Effects within this many standard errors are shrunk to zero.
_SIGNIFICANCE = 2


def seasonal_forecast(
    series: DataFrame,
    horizon: int = FORECAST_MONTHS,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return the point forecast and prediction interval for each series and step.

    ``season`` is the seasonal component included in both, in dollars. Every account that spans 24
    calendar months is forecast, however many of them are empty. Unobserved calendar months fall
    back to the category's seasonality. Flat series get no seasonal adjustment.
    """
    span_months = (
        F.months_between(F.element_at("months", -1), F.element_at("months", 1)) + 1
    )
    series = materialize(_with_scale(series.filter(span_months >= MIN_HISTORY_MONTHS)))
    series_effects = materialize(_fit_series_seasonality(series))

    def get_seasonal_effect(month: Column) -> Column:
        return coalesce_zero(
            F.when(F.col("method") != FLAT, F.element_at("seasons", F.month(month)))
        )

    deseasonalised = _blend_seasonality(series, series_effects).withColumn(
        "spent",
        F.zip_with(
            "months", "spent", lambda month, spent: spent - get_seasonal_effect(month)
        ),
    )
    # Correct for leverage: the seasonal fit absorbs some in-sample noise, but no future noise.
    residuals = F.transform(
        "residuals", lambda residual: residual / (1 - F.col("leverage"))
    )
    fits = fit_series(deseasonalised).withColumn("residuals", residuals)
    future_effect = get_seasonal_effect(F.col("month_start"))
    return project_forecast(fits, horizon, bootstrap, shift=future_effect).select(
        *ACCOUNT_CATEGORY,
        "step",
        "month_start",
        F.when(F.col("method") == FLAT, FLAT).otherwise(SEASONAL).alias("method"),
        future_effect.alias("season"),
        "point",
        "lo",
        "hi",
    )


def _aggregate_over_months(aggregate: Column) -> Column:
    """Apply an aggregate over all calendar months of a series, in a deterministic order."""
    window = Window.partitionBy(*ACCOUNT_CATEGORY).orderBy("month_no")
    return aggregate.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _with_scale(series: DataFrame) -> DataFrame:
    """Add ``scale``, the mean absolute monthly spend of each series."""
    abs_total = F.aggregate("spent", F.lit(0.0), lambda acc, spent: acc + F.abs(spent))
    return series.withColumn("scale", abs_total / F.size("spent"))


def _fit_series_seasonality(series: DataFrame) -> DataFrame:
    """Fit one slope and an effect per calendar month (``own``) to each series by least squares.

    ``noise`` is the residual variance. The slope is estimated from year-over-year changes within
    each calendar month, so growth is not mistaken for seasonality.
    """
    spent = F.col("spent").cast("double")
    time = F.year("month") * 12 + F.month("month")
    exploded_months = F.inline(F.arrays_zip("months", "spent")).alias("month", "spent")
    month_stats = (
        series.filter(F.col("method") == HOLT)
        .select(*ACCOUNT_CATEGORY, "scale", exploded_months)
        .groupBy(*ACCOUNT_CATEGORY, "scale", F.month("month").alias("month_no"))
        .agg(
            F.count("*").alias("years"),
            F.avg(spent).alias("mean"),
            F.avg(time).alias("time"),
            F.regr_sxx(spent, time).alias("sxx"),
            F.regr_sxy(spent, time).alias("sxy"),
            F.regr_syy(spent, time).alias("syy"),
        )
    )
    sxx, sxy, syy = (
        _aggregate_over_months(F.sum(name)) for name in ("sxx", "sxy", "syy")
    )
    slope = safe_divide(sxy, sxx)
    repeats = _aggregate_over_months(F.sum(F.col("years") - 1))
    fit_columns = {
        "repeats": repeats,
        "detrended": F.col("mean")
        - slope * (F.col("time") - _aggregate_over_months(F.avg("time"))),
        "noise": clip_lower(safe_divide(syy - slope * sxy, repeats - 1)),
    }
    return (
        month_stats.withColumns(fit_columns)
        .filter(F.col("repeats") >= _MIN_REPEATS)
        .withColumn(
            "own", F.col("detrended") - _aggregate_over_months(F.avg("detrended"))
        )
        .select(*ACCOUNT_CATEGORY, "scale", "month_no", "years", "noise", "own")
    )


def _pool_category_seasonality(series_effects: DataFrame) -> DataFrame:
    """Pool the scale-normalised effects of each category into ``shared``, keyed by month number."""
    effect = F.col("own") / F.col("scale")
    count = F.count("*")
    mean = deterministic_sum(effect) / count
    variance = clip_lower(deterministic_sum(effect * effect) / count - mean * mean)
    shrunk_mean = F.when(
        count > 1, mean * _shrinkage_weight(variance / (count - 1), mean * mean)
    )
    return (
        series_effects.groupBy("category", "month_no")
        .agg(coalesce_zero(shrunk_mean).alias("effect"), count.alias("peers"))
        .groupBy("category")
        .agg(
            _collect_month_map("effect").alias("shared"), F.sum("peers").alias("peers")
        )
    )


def _collect_month_map(value: Column | str) -> Column:
    return F.map_from_entries(F.collect_list(F.struct("month_no", value)))


def _shrinkage_weight(noise_variance: Column, squared_effect: Column) -> Column:
    """Return the fraction of an observed squared effect that exceeds the noise threshold."""
    return clip_lower(
        1 - safe_divide(_SIGNIFICANCE**2 * noise_variance, squared_effect, 1.0)
    )


def _blend_seasonality(series: DataFrame, series_effects: DataFrame) -> DataFrame:
    """Add ``seasons``, the twelve blended monthly effects in dollars, and their ``leverage``."""
    category_effects = _pool_category_seasonality(series_effects)

    def get_prior(month_no: Column) -> Column:
        return coalesce_zero(F.try_element_at("shared", month_no)) * F.col("scale")

    deviation = F.col("departure")
    mean_squared_deviation = _aggregate_over_months(
        F.avg(F.col("years") * deviation**2)
    )
    deviations = (
        attach(series_effects, category_effects, ["category"], weight="peers")
        .withColumn("departure", F.col("own") - get_prior(F.col("month_no")))
        .withColumn("departure", deviation - _aggregate_over_months(F.avg(deviation)))
        .withColumn("trust", _shrinkage_weight(F.col("noise"), mean_squared_deviation))
        .groupBy(*ACCOUNT_CATEGORY)
        .agg(
            _collect_month_map(F.col("trust") * deviation).alias("departures"),
            (F.max("trust") / F.avg("years")).alias("leverage"),
        )
    )
    seasonal_effects = F.transform(
        F.lit(list(range(1, 13))),
        lambda month_no: get_prior(month_no)
        + coalesce_zero(F.try_element_at("departures", month_no)),
    )
    return (
        attach(series, category_effects, ["category"], weight="peers")
        .join(deviations, [*ACCOUNT_CATEGORY], "left")
        .withColumns(
            {"seasons": seasonal_effects, "leverage": coalesce_zero("leverage")}
        )
    )
