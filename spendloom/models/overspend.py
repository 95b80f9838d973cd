"""Early-month prediction of whether a category will overspend enough to trigger an alert.

A case's risk is the overrun rate of similar historical cases, with hierarchical smoothing. Each
level's rate is shrunk towards the coarser level's, more strongly when it has few observations:

1. whether more than half the budget is already spent;
2. level 1 by category, and level 1 by *pressure*: the ratio of the account's average spend in the
   rest of the month to the remaining budget;
3. all three features together.

The model needs a single aggregation and no iteration, and is deterministic.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.money import is_alert, safe_divide, total, sum_where
from spendloom.operators.summaries import ACCOUNT_CATEGORY, CATEGORY_MONTH, as_summary
from spendloom.plans.lineage import materialize
from spendloom.plans.lookup import attach
from spendloom.policy import ALERT_TOLERANCE

_FEATURE_COLUMNS = ("half_gone", "category", "pressure")

# Pressure is bucketed on a log2 scale and clipped to plus or minus this value.
_MAX_PRESSURE = 4


def build_overspend_cases(
    source: DataFrame, early_days: int = 10, tolerance: Decimal = ALERT_TOLERANCE
) -> DataFrame:
    """Build features as of day ``early_days``, and the label, for category-months budgeted by then."""
    is_early = F.dayofmonth("txn_date") <= early_days
    monthly_spend = (
        as_summary(source)
        .groupBy(*CATEGORY_MONTH)
        .agg(
            F.max(F.when(is_early, F.col("max_budget"))).alias("budget"),
            sum_where(is_early, "spent").alias("early_spent"),
            total("spent").alias("spent"),
        )
    )
    budget = F.col("budget")
    early_spent = F.col("early_spent")
    month_window = Window.partitionBy(*ACCOUNT_CATEGORY).orderBy("month_start")
    avg_late_spent = F.avg((F.col("spent") - early_spent).cast("double")).over(
        month_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ratio = safe_divide("usual_rest", budget * F.lit(1 + tolerance) - early_spent)
    log2_bucket = F.floor(F.log2(F.greatest(ratio, F.lit(0.5**_MAX_PRESSURE))))
    pressure = (
        F.when(is_alert(early_spent, budget, tolerance), "over")
        .when(F.isnull("usual_rest"), "new")
        .otherwise(F.least(log2_bucket, F.lit(_MAX_PRESSURE)).cast("string"))
    )
    return (
        monthly_spend.withColumn("usual_rest", avg_late_spent)
        .filter(budget > 0)
        .select(
            *CATEGORY_MONTH,
            "budget",
            "early_spent",
            is_alert("spent", budget, tolerance).alias("overran"),
            (early_spent * 2 > budget).alias("half_gone"),
            pressure.alias("pressure"),
        )
    )


def predict_overspend_risk(
    cases: DataFrame, cutoff: date, smoothing: float = 30.0
) -> DataFrame:
    """Train on cases before the month of ``cutoff`` and predict ``risk`` for the rest.

    ``smoothing`` is the number of cases at which a group's own rate has the same weight as its prior.
    """
    cases = materialize(cases)
    is_train = F.col("month_start") < cutoff.replace(day=1)
    group_counts = cases.groupBy(*_FEATURE_COLUMNS).agg(
        F.count("*").alias("cases"),
        F.count_if(is_train).alias("seen"),
        F.count_if(is_train & F.col("overran")).alias("overruns"),
    )

    def smoothed_rate(features: Sequence[str], prior: Column) -> Column:
        window = Window.partitionBy(*features)
        n_overruns = F.sum("overruns").over(window)
        n_train = F.sum("seen").over(window)
        return (n_overruns + smoothing * prior) / (n_train + smoothing)

    def odds(probability: Column) -> Column:
        return probability / F.greatest(1 - probability, F.lit(1e-12))

    base_rate = smoothed_rate(["half_gone"], F.lit(0.5))
    category_rate, pressure_rate = (
        smoothed_rate(["half_gone", feature], base_rate)
        for feature in _FEATURE_COLUMNS[1:]
    )
    prior_odds = odds(category_rate) * odds(pressure_rate) / odds(base_rate)
    risks = group_counts.select(
        *_FEATURE_COLUMNS,
        "cases",
        smoothed_rate(_FEATURE_COLUMNS, prior_odds / (1 + prior_odds)).alias("risk"),
    )
    scored = attach(cases.filter(~is_train), risks, _FEATURE_COLUMNS, weight="cases")
    return scored.select(*CATEGORY_MONTH, "budget", "early_spent", "overran", "risk")
