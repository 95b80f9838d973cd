"""Comparisons of spend against three kinds of limit.

These are the category budgets recorded on the transactions, the account's budget plan, and its
overall monthly cap. They are set independently, and none is used as a fallback for another.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.dates import month_start
from spendloom.functions.money import (
    AMOUNT_TYPE,
    cast_to_total,
    difference,
    is_alert,
    coalesce_zero,
    relative_change,
    safe_divide,
    total,
    sum_where,
)
from spendloom.operators.ledger import is_fixed_cost, filter_usable_rows
from spendloom.operators.periods import (
    month_index_within,
    count_active_months,
    spend_to_date,
)
from spendloom.operators.summaries import (
    ACCOUNT,
    ACCOUNT_CATEGORY,
    ACCOUNT_MONTH,
    CATEGORY_MONTH,
    as_summary,
    summarise,
)
from spendloom.plans.groups import pivot_to_axis, get_cell_value
from spendloom.plans.lookup import attach
from spendloom.policy import ALERT_TOLERANCE, DEFAULT_MONTHLY_CAP, FIXED_COSTS


def category_month_budgets(ledger: DataFrame) -> DataFrame:
    """Return the first budget, maximum budget and distinct budget count per category-month."""
    return (
        summarise(ledger, *CATEGORY_MONTH, "budget_allocated")
        .groupBy(*CATEGORY_MONTH)
        .agg(
            F.min_by("budget_allocated", "first_position").alias("first_budget"),
            F.max("budget_allocated").alias("max_budget"),
            F.count("budget_allocated").cast("int").alias("distinct_budgets"),
        )
    )


def latest_budgets(ledger: DataFrame) -> DataFrame:
    """Return the latest non-null budget per category, for use as the plan when a ledger has none."""
    budgeted = as_summary(ledger).filter(F.isnotnull("budget_allocated"))
    latest_budget = F.max_by("budget_allocated", "first_position")
    return budgeted.groupBy(*ACCOUNT_CATEGORY).agg(
        latest_budget.alias("monthly_budget")
    )


def budget_status(source: DataFrame, tolerance: Decimal = ALERT_TOLERANCE) -> DataFrame:
    """Return variance, over-budget and alert flags per category-month; a null budget counts as 0."""
    monthly_spend = summarise(source, *CATEGORY_MONTH)
    budget = coalesce_zero("max_budget").alias("budget")
    return monthly_spend.select(*CATEGORY_MONTH, "spent", budget).withColumns(
        {
            "variance": difference("spent", "budget"),
            "variance_pct": relative_change("spent", "budget"),
            "over_budget": F.col("spent") > F.col("budget"),
            "alert": is_alert("spent", "budget", tolerance),
        }
    )


def budget_breach_dates(
    source: DataFrame, tolerance: Decimal = ALERT_TOLERANCE
) -> DataFrame:
    """Return the first dates a category's month-to-date spend exceeded its budget and alerted.

    Spend is measured at the end of each day. A breach is reported even if later refunds reverse
    it. Months without a budget cannot be breached.
    """
    daily_spend = summarise(source, *CATEGORY_MONTH, "txn_date").withColumns(
        {
            "to_date": spend_to_date(CATEGORY_MONTH, "txn_date"),
            "budget": F.max("max_budget").over(Window.partitionBy(*CATEGORY_MONTH)),
        }
    )
    breach_date = F.when(F.col("to_date") > F.col("budget"), F.col("txn_date"))
    alert_date = F.when(is_alert("to_date", "budget", tolerance), F.col("txn_date"))
    monthly_spend = daily_spend.groupBy(*CATEGORY_MONTH, "budget").agg(
        F.min(breach_date).alias("breach_date"),
        F.min_by("to_date", breach_date).alias("spent_at_breach"),
        F.min(alert_date).alias("alert_date"),
        total("spent").alias("spent"),
    )
    return monthly_spend.filter(F.isnotnull("breach_date"))


def overspend_streaks(
    source: DataFrame, min_months: int = 2, tolerance: Decimal = ALERT_TOLERANCE
) -> DataFrame:
    """Return streaks of consecutive calendar months in which a category triggers a budget alert."""
    alerts = summarise(source, *CATEGORY_MONTH).filter(
        is_alert("spent", "max_budget", tolerance)
    )
    # Gaps and islands: subtracting each alert's index maps all months of a streak to the same date.
    streak_key = F.add_months("month_start", -month_index_within(ACCOUNT_CATEGORY))
    streaks = (
        alerts.withColumn("run", streak_key)
        .groupBy(*ACCOUNT_CATEGORY, "run")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.count("*").cast("int").alias("months"),
            total(difference("spent", "max_budget")).alias("overspend"),
        )
    )
    return streaks.filter(F.col("months") >= min_months).drop("run")


def with_monthly_cap(
    summary: DataFrame, accounts: DataFrame, default: Decimal = DEFAULT_MONTHLY_CAP
) -> DataFrame:
    """Add the account's ``monthly_cap`` to rows of a per-account summary."""
    joined = summary.join(
        accounts.select("account_id", "monthly_cap"), "account_id", "left"
    )
    return joined.withColumn(
        "monthly_cap", F.coalesce("monthly_cap", F.lit(default).cast(AMOUNT_TYPE))
    )


def with_plan_total(summary: DataFrame, plans: DataFrame) -> DataFrame:
    """Add ``plan_total``, the sum of all the account's planned budgets, used or not.

    A plan without an ``account_id`` column applies to every account.
    """
    if "account_id" not in plans.columns:
        global_total = plans.agg(coalesce_zero(total("monthly_budget")))
        return summary.withColumn("plan_total", global_total.scalar())
    totals = plans.groupBy("account_id").agg(
        total("monthly_budget").alias("plan_total")
    )
    joined = summary.join(totals, "account_id", "left")
    return joined.withColumn("plan_total", coalesce_zero("plan_total"))


def monthly_vs_plan(
    source: DataFrame, plans: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compare each month's spend with the account's planned total and its overall cap."""
    monthly_spend = summarise(source, *ACCOUNT_MONTH).select(*ACCOUNT_MONTH, "spent")
    return with_monthly_cap(
        with_plan_total(monthly_spend, plans), accounts
    ).withColumns(
        {
            "plan_variance": difference("spent", "plan_total"),
            "cap_variance": difference("spent", "monthly_cap"),
        }
    )


def plan_vs_actual(source: DataFrame, plans: DataFrame) -> DataFrame:
    """Compare planned and actual spend per category, including unused budgets and unbudgeted spend.

    A budget applies to every month in which the account was active in any category.
    """
    actuals = (
        summarise(source, *CATEGORY_MONTH)
        .withColumn("months", count_active_months())
        .groupBy(*ACCOUNT_CATEGORY, "months")
        .agg(total("spent").alias("actual"))
    )
    joined = actuals.join(plans, [*ACCOUNT_CATEGORY], "full").withColumn(
        "months", coalesce_zero(F.max("months").over(Window.partitionBy(*ACCOUNT)))
    )
    status = (
        F.when(F.isnull("actual"), "unused")
        .when(F.isnull("monthly_budget"), "unbudgeted")
        .otherwise("matched")
    )
    return joined.select(
        *ACCOUNT_CATEGORY,
        status.alias("status"),
        "months",
        cast_to_total(coalesce_zero("monthly_budget") * F.col("months")).alias(
            "planned"
        ),
        coalesce_zero("actual").alias("actual"),
    ).withColumn("variance", difference("actual", "planned"))


def budget_suggestions(
    source: DataFrame, plans: DataFrame, percent: int = 80
) -> DataFrame:
    """Suggest the smallest budget per category that covers ``percent`` of the account's months.

    Also returns the planned budget, if any, and the number of months that stayed within it.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    monthly_spend = summarise(source, *CATEGORY_MONTH)
    sorted_spend = F.sort_array(
        F.transform("month_start", lambda month: get_cell_value(month, "spent"))
    )
    series = pivot_to_axis(
        monthly_spend, ACCOUNT, ACCOUNT_CATEGORY, "month_start", ["spent"]
    ).select(
        *ACCOUNT_CATEGORY,
        F.size("month_start").alias("months"),
        sorted_spend.alias("spent"),
    )
    percentile_spend = F.element_at(
        "spent", F.ceil(F.col("months") * percent / 100).cast("int")
    )
    planned_budget = F.col("monthly_budget")
    months_within_plan = F.size(
        F.filter("spent", lambda spent: spent <= planned_budget)
    )
    return series.join(plans, [*ACCOUNT_CATEGORY], "left").select(
        *ACCOUNT_CATEGORY,
        "months",
        F.greatest(percentile_spend, F.lit(0)).alias("suggested_budget"),
        planned_budget,
        F.when(planned_budget.isNotNull(), months_within_plan).alias(
            "months_within_plan"
        ),
    )


def fixed_variable_split(
    source: DataFrame, accounts: DataFrame, fixed: Sequence[str] = FIXED_COSTS
) -> DataFrame:
    """Return each month's fixed and variable costs, and the cap remaining after fixed costs."""
    fixed_spent = sum_where(is_fixed_cost(fixed), "spent")
    monthly_spend = (
        as_summary(source)
        .groupBy(*ACCOUNT_MONTH)
        .agg(
            fixed_spent.alias("fixed_spent"),
            difference(total("spent"), fixed_spent).alias("variable_spent"),
            safe_divide(fixed_spent, total("spent")).alias("fixed_share"),
        )
    )
    return (
        with_monthly_cap(monthly_spend, accounts)
        .withColumn("cap_after_fixed", difference("monthly_cap", "fixed_spent"))
        .drop("monthly_cap")
    )


def repeated_fixed_charges(
    ledger: DataFrame, fixed: Sequence[str] = FIXED_COSTS
) -> DataFrame:
    """Find fixed costs charged more than once by a vendor in a month, ignoring duplicate rows.

    ``in_last_month`` marks those that inflate the flat forecast, which repeats the last month.
    """
    rows = filter_usable_rows(ledger).withColumn("month_start", month_start("txn_date"))
    bill_key = [*ACCOUNT_CATEGORY, "vendor", "month_start"]
    repeated_charges = (
        rows.filter(
            is_fixed_cost(fixed) & F.isnotnull("vendor") & (F.col("amount") > 0)
        )
        .select(*bill_key, "transaction_id", "txn_date", "amount")
        .distinct()
        .groupBy(*bill_key)
        .agg(
            F.count("*").alias("charges"),
            total("amount").alias("spent"),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
        )
        .filter(F.col("charges") > 1)
    )
    account_activity = rows.groupBy(*ACCOUNT).agg(
        F.max("month_start").alias("last_month"), F.count("*").alias("txns")
    )
    in_last_month = F.col("month_start") == F.col("last_month")
    return attach(repeated_charges, account_activity, ACCOUNT, weight="txns").select(
        *repeated_charges.columns, in_last_month.alias("in_last_month")
    )
