"""Report tables by month, category, weekday, payment method and vendor."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from spendloom.jobs import analytics
from spendloom.operators import reports
from spendloom.sources.storage import new_work_folder
from spendloom.sources.tables import read_ledger

MAIN_CATEGORIES = {
    "rent": "Rent",
    "utilities": "Utilities",
    "subscriptions": "Subscriptions",
    "food_shopping": "Food Shopping",
    "eating_out": "Eating Out",
    "transit": "Transit",
    "leisure": "Leisure",
}


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's monthly spend and monthly budget."""
    return reports.monthly_trend(read_ledger(spark, data_dir))


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each account's categories by spend, with their share of the total."""
    return reports.category_totals(read_ledger(spark, data_dir))


def category_budget_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's total spend with the budgets for its active months."""
    return reports.category_budget_vs_actual(read_ledger(spark, data_dir))


def weekday_heatmap_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean transaction amount by category and weekday."""
    return reports.weekday_heatmap_mean(read_ledger(spark, data_dir))


def weekday_heatmap_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend by category and weekday."""
    return reports.weekday_heatmap_sum(read_ledger(spark, data_dir))


def month_category_matrix(
    spark: SparkSession,
    data_dir: str,
    pivot_columns: Mapping[str, str] = MAIN_CATEGORIES,
) -> DataFrame:
    """Pivot each account's monthly spend into one column per main category."""
    return reports.month_category_matrix(read_ledger(spark, data_dir), pivot_columns)


def expensive_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each account's weekdays by spend, with the top category for each weekday."""
    return reports.expensive_weekdays(read_ledger(spark, data_dir))


def payment_method_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's spend and transaction count by payment method."""
    return reports.payment_method_summary(read_ledger(spark, data_dir))


def top_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top twelve vendors, with counts and bar chart labels."""
    return reports.top_vendors(read_ledger(spark, data_dir))


def spending_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven report tables and return all their chart points."""
    output_dir = new_work_folder(spark, "report")
    return analytics.build_chart_points(
        analytics.spending_report(read_ledger(spark, data_dir), output_dir)
    )
