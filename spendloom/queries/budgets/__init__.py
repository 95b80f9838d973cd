"""Queries comparing spend with category budgets, budget plans and monthly caps."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators import bills, budgets
from spendloom.sources.tables import read_ledger, read_table


def category_month_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one budget per category and month from the denormalized transaction values."""
    return budgets.category_month_budgets(read_ledger(spark, data_dir))


def latest_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each account's budget plan from its latest transactions."""
    return budgets.latest_budgets(read_ledger(spark, data_dir))


def budget_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each category-month as over or within budget, alerting when more than 10% over."""
    return budgets.budget_status(read_ledger(spark, data_dir))


def budget_breach_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which a category exceeded 100% and 110% of its monthly budget."""
    return budgets.budget_breach_dates(read_ledger(spark, data_dir))


def overspend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that are more than 10% over budget in consecutive months."""
    return budgets.overspend_streaks(read_ledger(spark, data_dir))


def monthly_vs_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly spend with each account's planned total and cap."""
    plans = read_table(spark, data_dir, "budget_plans")
    accounts = read_table(spark, data_dir, "accounts")
    return budgets.monthly_vs_plan(read_ledger(spark, data_dir), plans, accounts)


def plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and actual spend per category, with unused budgets and unbudgeted spend."""
    plans = read_table(spark, data_dir, "budget_plans")
    return budgets.plan_vs_actual(read_ledger(spark, data_dir), plans)


def budget_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest category budgets at the 80th percentile of monthly spend, alongside the plan."""
    plans = read_table(spark, data_dir, "budget_plans")
    return budgets.budget_suggestions(read_ledger(spark, data_dir), plans)


def fixed_variable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly fixed and variable costs, and the cap remaining after fixed costs."""
    accounts = read_table(spark, data_dir, "accounts")
    return budgets.fixed_variable_split(read_ledger(spark, data_dir), accounts)


def repeated_fixed_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fixed costs paid to the same vendor more than once in a month."""
    return budgets.repeated_fixed_charges(read_ledger(spark, data_dir))


def recurring_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect monthly bills by payment interval, with the latest price change and next due date."""
    return bills.recurring_bills(read_ledger(spark, data_dir))
