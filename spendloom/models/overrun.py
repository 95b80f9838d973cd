"""Probability that an account exceeds its monthly cap in a future month.

Summing per-category prediction intervals assumes perfectly correlated errors, while sampling
categories separately assumes independence. Instead, each scenario is one historical month: the sum
of that month's one-step errors across the account's categories. There are few such months, so each
is used exactly once. Short histories are supplemented with errors pooled from all accounts and
scaled to the account's spend.

The forecast can mistake a recently skipped or double-paid bill for a level shift. Each error is
therefore added to both the forecast and the median of recent months, with equal weight.
"""

from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.money import (
    clip_lower,
    coalesce_zero,
    deterministic_sum,
    safe_divide,
)
from spendloom.operators.budgets import with_monthly_cap
from spendloom.operators.forecast import (
    FLAT,
    fit_series,
    project_forecast,
    total_forecast,
)
from spendloom.operators.summaries import ACCOUNT
from spendloom.plans.lineage import materialize
from spendloom.policy import BAND_LEVEL, FORECAST_MONTHS

# Number of pooled error quantiles, and their total weight in months of an account's own history.
BORROWED_ERRORS, BORROWED_MONTHS = 48, 6

RECENT_MONTHS = 3

# Prior standard deviation of relative errors, which dominates until enough errors are observed.
_DEFAULT_RELATIVE_SPREAD = 0.3

_ACCOUNT_STEP_KEY = (*ACCOUNT, "step", "month_start")


def cap_overrun_probability(
    series: DataFrame,
    accounts: DataFrame,
    horizon: int = FORECAST_MONTHS,
    level: float = BAND_LEVEL,
) -> DataFrame:
    """Return the total forecast, ``scenarios`` count and overrun probability per account and step.

    ``scenarios`` counts only the account's own history. ``lo`` and ``hi`` bound the central
    ``level`` fraction of outcomes. The probability is smoothed with a pseudocount of 0.5 on each
    side of the cap, so it is never exactly 0 or 1.
    """
    account_errors = materialize(_compute_account_errors(series, horizon))
    pooled_errors = F.lit(_error_quantiles(account_errors))

    def scale_and_weight(errors: Column, scale: Column, weight: int) -> Column:
        weight_col = F.lit(weight).alias("weight")
        return F.transform(
            errors, lambda error: F.struct((error * scale).alias("error"), weight_col)
        )

    weighted_errors = F.concat(
        scale_and_weight(
            F.col("errors"), F.lit(1.0), BORROWED_ERRORS // BORROWED_MONTHS
        ),
        scale_and_weight(pooled_errors, F.col("scale"), 1),
    )
    interval = F.percentile(
        "outcome", [(1 - level) / 2, (1 + level) / 2], F.col("weight")
    )
    overrun_weight = F.when(
        F.col("outcome") > F.col("monthly_cap"), F.col("weight")
    ).otherwise(0)
    return (
        with_monthly_cap(account_errors, accounts)
        .withColumn("scenarios", F.size("errors"))
        .select(
            *_ACCOUNT_STEP_KEY,
            "monthly_cap",
            "point",
            "recent",
            "scenarios",
            F.inline(weighted_errors)
        )
        .withColumn("centre", F.explode(F.array("point", "recent")))
        .withColumn("outcome", clip_lower(F.col("centre") + F.col("error")))
        .groupBy(*_ACCOUNT_STEP_KEY, "monthly_cap", "point")
        .agg(
            interval[0].alias("lo"),
            interval[1].alias("hi"),
            F.max("scenarios").alias("scenarios"),
            ((F.sum(overrun_weight) + 0.5) / (F.sum("weight") + 1)).alias(
                "overrun_probability"
            ),
        )
    )


def _compute_account_errors(series: DataFrame, horizon: int) -> DataFrame:
    """Return ``point``, ``errors``, the ``recent`` median and ``scale`` per account and step."""
    fits = materialize(fit_series(series))
    month_index = F.col("past")
    flat_error = F.when(
        F.col("method") == FLAT, F.col("paid") - F.get("spent", month_index - 1)
    )
    histories = (
        fits.select("*", F.posexplode("spent").alias("past", "paid"))
        .groupBy(
            *ACCOUNT,
            "past",
            (month_index >= F.size("months") - RECENT_MONTHS).alias("is_recent")
        )
        .agg(
            F.sum("paid").alias("paid"),
            coalesce_zero(F.sum(flat_error)).cast("double").alias("flat"),
            coalesce_zero(deterministic_sum(F.get("residuals", month_index - 1))).alias(
                "fitted"
            ),
        )
        .groupBy(*ACCOUNT)
        .agg(
            F.collect_list(F.when(month_index > 0, F.struct("flat", "fitted"))).alias(
                "errors"
            ),
            F.median(F.when(F.col("is_recent"), F.col("paid"))).alias("recent"),
            F.avg(F.abs("paid")).cast("double").alias("scale"),
        )
    )
    errors = F.transform(
        "errors", lambda error: error["flat"] + error["fitted"] * F.col("wider")
    )
    return (
        total_forecast(project_forecast(fits, horizon))
        .join(histories, [*ACCOUNT])
        .withColumn(
            "wider", _error_inflation_factor(F.size("errors") + 1, F.col("step"))
        )
        .select(*_ACCOUNT_STEP_KEY, "point", errors.alias("errors"), "recent", "scale")
    )


def _error_quantiles(account_errors: DataFrame) -> list[float]:
    """Return evenly spaced quantiles of the pooled errors, normalized by each account's scale.

    Uses a histogram with 1% bins, clipped to ten times the scale, so at most 2,001 rows are collected.
    """
    error_pct = F.round(100 * safe_divide("error", "scale"))
    histogram = (
        account_errors.select("scale", F.explode("errors").alias("error"))
        .groupBy(
            F.least(F.greatest(error_pct, F.lit(-1000)), F.lit(1000)).alias("percent")
        )
        .count()
        .toArrow()
    )
    probabilities = (np.arange(BORROWED_ERRORS) + 0.5) / BORROWED_ERRORS
    prior_errors = [
        NormalDist(0, _DEFAULT_RELATIVE_SPREAD).inv_cdf(p) for p in probabilities
    ]
    errors = np.append(np.asarray(histogram["percent"]) / 100, prior_errors)
    order = np.argsort(errors)
    cum_counts = np.append(histogram["count"], np.ones(len(prior_errors)))[
        order
    ].cumsum()
    return errors[order][
        np.searchsorted(cum_counts, probabilities * cum_counts[-1])
    ].tolist()


def _error_inflation_factor(n_months: Column, step: Column) -> Column:
    """Return the factor that scales a linear fit's residuals to errors ``step`` months ahead.

    This is the square root of the least-squares prediction variance over the residual variance.
    """
    extrapolation_term = safe_divide(
        12 * F.pow(step + (n_months - 1) / 2, 2), F.pow(n_months, 2) - 1
    )
    return F.sqrt(
        safe_divide(
            n_months + 1 + extrapolation_term, F.greatest(n_months - 2, F.lit(0))
        )
    )
