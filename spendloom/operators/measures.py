"""Budget measures at any grain, specified by ``by``.

Budgets are non-additive across vendors and payment methods, which all share the same monthly
budget. Measures are therefore recomputed for each grain rather than rolled up from a finer one.
"""

import calendar
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.columns import ColumnLike, to_column
from spendloom.functions import labels
from spendloom.functions.money import (
    cast_to_total,
    difference,
    coalesce_zero,
    relative_change,
    safe_divide,
    total,
    sum_where,
)
from spendloom.operators.ledger import LedgerFilter, filter_ledger
from spendloom.operators.periods import (
    previous_month_spend,
    spend_to_date,
    cumulative_window,
)
from spendloom.operators.summaries import (
    ACCOUNT,
    ACCOUNT_CATEGORY,
    ACCOUNT_MONTH,
    CATEGORY_MONTH,
    as_summary,
    repartition_by_account,
    summarise,
)
from spendloom.plans.groups import repartition_by_group, top_k
from spendloom.plans.parts import apply_with_skew_split


def _aggregate_category_months(source: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate each group by category and month, with the maximum ``budget`` or 0 if none."""
    summary_df = summarise(source, *by, *CATEGORY_MONTH).withColumn(
        "budget", coalesce_zero("max_budget")
    )
    return repartition_by_account(summary_df, by)


def _aggregate_monthly_budgets(source: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        _aggregate_category_months(source, by)
        .groupBy(*dict.fromkeys([*by, "month_start"]))
        .agg(
            F.sum("txns").alias("txns"),
            total("spent").alias("spent"),
            total("budget").alias("budget"),
            F.bit_or("day_mask").alias("day_mask"),
        )
    )


def _range_slope() -> Column:
    return safe_divide(difference(F.max("spent"), F.min("spent")), F.count("*") - 1)


def _budget_days_remaining(
    spent: ColumnLike, budget: ColumnLike, spend_days: ColumnLike
) -> Column:
    days_remaining = safe_divide(
        difference(budget, spent), safe_divide(spent, spend_days)
    )
    return F.when(to_column(budget) > to_column(spent), days_remaining).otherwise(0.0)


def _spend_share(spend_col: str, by: Sequence[str]) -> Column:
    return safe_divide(spend_col, F.sum(spend_col).over(Window.partitionBy(*by)))


def _compute_measures(monthly_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the measures from each group's monthly totals."""
    spent, budget = total("spent"), total("budget")
    spend_days = F.sum(F.bit_count("day_mask"))
    return monthly_df.groupBy(*by).agg(
        F.sum("txns").alias("txns"),
        F.count("*").alias("months"),
        spend_days.alias("spend_days"),
        spent.alias("spent"),
        safe_divide(spent, F.sum("txns")).alias("avg_transaction"),
        safe_divide(spent, F.count("*")).alias("burn_rate"),
        budget.alias("budget"),
        difference(spent, budget).alias("variance"),
        relative_change(spent, budget).alias("variance_pct"),
        (F.max("spent") + _range_slope()).alias("forecast"),
        _budget_days_remaining(spent, budget, spend_days).alias("days_left"),
    )


def evaluate_measures(source: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Compute all measures that depend only on a group's own rows; select the ones you need.

    Includes spend, average transaction, burn rate, budget, absolute and relative variance, the
    range forecast and days of budget remaining, along with the underlying counts.
    """
    return _compute_measures(_aggregate_monthly_budgets(source, by), by)


def total_spending(source: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Return total spend, transaction count and average transaction amount per group."""
    average = safe_divide("spent", "txns").alias("avg_transaction")
    return summarise(source, *by).select(*by, "spent", "txns", average)


def category_share(source: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Return each category's share of group spend. Filter categories after this, not before."""
    totals_df = summarise(source, *by, "category")
    return totals_df.select(
        *by, "category", "spent", _spend_share("spent", by).alias("share")
    )


def monthly_burn_rate(source: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Return average spend per active month.

    ``burn_rate_by_month_no`` ignores the year, so two Januaries count as one month.
    """
    spent, month_count = total("spent"), F.count("*")
    month_bit = F.call_function("shiftleft", F.lit(1), F.month("month_start"))
    month_number_count = F.bit_count(F.bit_or(month_bit))
    return (
        summarise(source, *by, "month_start")
        .groupBy(*by)
        .agg(
            spent.alias("spent"),
            month_count.cast("int").alias("months"),
            safe_divide(spent, month_count).alias("burn_rate"),
            month_number_count.alias("month_numbers"),
            safe_divide(spent, month_number_count).alias("burn_rate_by_month_no"),
        )
    )


def budget_variance(source: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Compare spend with budget for each group.

    The ``*_by_month_no`` columns ignore the year, so two Januaries share one budget.
    """
    month_of_year_df = (
        _aggregate_category_months(source, by)
        .groupBy(*dict.fromkeys([*by, *ACCOUNT_CATEGORY]), F.month("month_start"))
        .agg(
            total("spent").alias("spent"),
            total("budget").alias("budget"),
            coalesce_zero(F.max("max_budget")).alias("shared_budget"),
        )
    )
    spent = total("spent")
    budget = total("budget")
    shared_budget = total("shared_budget")
    return month_of_year_df.groupBy(*by).agg(
        spent.alias("spent"),
        budget.alias("budget"),
        difference(spent, budget).alias("variance"),
        relative_change(spent, budget).alias("variance_pct"),
        shared_budget.alias("budget_by_month_no"),
        difference(spent, shared_budget).alias("variance_by_month_no"),
    )


def range_forecast(source: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Return a deliberately high heuristic forecast: max monthly spend + range / (months - 1)."""
    return (
        summarise(source, *by, "month_start")
        .groupBy(*by)
        .agg(
            F.count("*").cast("int").alias("months"),
            F.min("spent").alias("min_month_spent"),
            F.max("spent").alias("max_month_spent"),
            _range_slope().alias("slope"),
        )
        .withColumn("forecast", F.col("max_month_spent") + F.col("slope"))
    )


def days_until_budget_exceeded(source: DataFrame) -> DataFrame:
    """Estimate the days of budget remaining after each spending day, at the month-to-date rate.

    A category's budget takes effect on the day it first appears, so later data never changes an
    earlier row. The monthly budget is the running sum of these daily increments.
    """
    return apply_with_skew_split(source, "account_id", _days_until_budget_exceeded)


def _days_until_budget_exceeded(source: DataFrame) -> DataFrame:
    summary_df = repartition_by_group(
        summarise(source, *CATEGORY_MONTH, "txn_date"), ACCOUNT_MONTH
    )
    to_date_window = cumulative_window(CATEGORY_MONTH, "txn_date")
    prior_days_window = to_date_window.rowsBetween(Window.unboundedPreceding, -1)
    max_budget = F.max("max_budget")
    budget_delta = coalesce_zero(max_budget.over(to_date_window)) - coalesce_zero(
        max_budget.over(prior_days_window)
    )
    daily_df = (
        summary_df.withColumn("added", budget_delta)
        .groupBy(*ACCOUNT_MONTH, "txn_date")
        .agg(total("spent").alias("spent"), total("added").alias("added"))
    )
    month_to_date_window = cumulative_window(ACCOUNT_MONTH, "txn_date")
    return daily_df.select(
        "account_id",
        "txn_date",
        spend_to_date(ACCOUNT_MONTH, "txn_date").alias("spent"),
        cast_to_total(F.sum("added").over(month_to_date_window)).alias("budget"),
        F.row_number().over(month_to_date_window).alias("spend_days"),
    ).withColumns(
        {
            "daily_rate": safe_divide("spent", "spend_days"),
            "days_left": _budget_days_remaining("spent", "budget", "spend_days"),
        }
    )


def sliced_measures(ledger: DataFrame, ledger_filter: LedgerFilter) -> DataFrame:
    """Compute monthly measures for the filtered rows. Three measures override part of the filter.

    ``share`` ignores the category filter. ``mom_change`` and ``cumulative`` ignore the date range
    and use whole months. The payment method and vendor filters always apply.
    """
    end = ledger_filter.end
    month_end = end and end.replace(day=calendar.monthrange(end.year, end.month)[1])
    base_df = filter_ledger(
        ledger, replace(ledger_filter, categories=None, start=None, end=month_end)
    )
    in_period = LedgerFilter(start=ledger_filter.start, end=end).condition()
    monthly_df = (
        as_summary(base_df)
        .groupBy(*CATEGORY_MONTH)
        .agg(
            total("spent").alias("spent"),
            sum_where(in_period, "spent").alias("period_spent"),
            F.count_if(in_period).alias("txns"),
        )
    )
    measures_df = repartition_by_group(monthly_df, ACCOUNT).withColumns(
        {
            "avg_transaction": safe_divide("period_spent", "txns"),
            "share": _spend_share("period_spent", ACCOUNT_MONTH),
            "mom_change": relative_change(
                "spent", previous_month_spend(ACCOUNT_CATEGORY)
            ),
            "cumulative": spend_to_date(ACCOUNT_CATEGORY),
        }
    )
    is_selected = LedgerFilter(categories=ledger_filter.categories).condition() & (
        F.col("txns") > 0
    )
    return measures_df.filter(is_selected).select(
        *CATEGORY_MONTH,
        "txns",
        F.col("period_spent").alias("spent"),
        "avg_transaction",
        "share",
        "mom_change",
        "cumulative",
    )


def measure_table(source: DataFrame) -> DataFrame:
    """Compute all eleven measures per account and category, at monthly and yearly grain."""
    return apply_with_skew_split(source, "account_id", _build_measure_table)


def _build_measure_table(source: DataFrame) -> DataFrame:
    mom_change = relative_change("spent", previous_month_spend(ACCOUNT_CATEGORY))
    monthly_df = _aggregate_category_months(source, ACCOUNT).withColumn(
        "mom_change", mom_change
    )
    periods_df = monthly_df.withColumn(
        "grain", F.explode(F.lit(["month", "year"]))
    ).withColumns(
        {
            "period_start": F.call_function("trunc", "month_start", "grain"),
            "mom_change": F.when(F.col("grain") == "month", F.col("mom_change")),
        }
    )
    period_keys = [*ACCOUNT_CATEGORY, "grain", "period_start"]
    return _compute_measures(periods_df, [*period_keys, "mom_change"]).select(
        *period_keys,
        "spent",
        "avg_transaction",
        "burn_rate",
        "budget",
        "variance",
        "variance_pct",
        "mom_change",
        spend_to_date([*ACCOUNT_CATEGORY, "grain"], "period_start").alias("cumulative"),
        _spend_share("spent", ["account_id", "grain", "period_start"]).alias("share"),
        "forecast",
        "days_left",
    )


def kpi_card_labels(source: DataFrame) -> DataFrame:
    """Format each account's latest month as KPI card labels with a red or green status."""
    monthly_df = _aggregate_monthly_budgets(source, ACCOUNT).withColumn(
        "previous", previous_month_spend(ACCOUNT)
    )
    latest_df = top_k(monthly_df, ACCOUNT, [F.desc("month_start")], 1, "recency")
    variance = difference("spent", "budget")
    return latest_df.select(
        *ACCOUNT_MONTH,
        labels.format_currency("spent").alias("spent_label"),
        labels.format_currency("budget").alias("budget_label"),
        labels.format_currency(variance).alias("variance_label"),
        labels.format_percentage(variance, "budget").alias("variance_pct_label"),
        labels.format_percentage(difference("spent", "previous"), "previous").alias(
            "mom_label"
        ),
        labels.status_colour(variance).alias("variance_colour"),
        labels.status_colour(relative_change("spent", "previous")).alias("mom_colour"),
    )
