"""Queries for the budget measures and their date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendloom.jobs import analytics
from spendloom.operators import measures, periods
from spendloom.operators.ledger import LedgerFilter
from spendloom.operators.summaries import ACCOUNT_CATEGORY, ACCOUNT_MONTH
from spendloom.sources.storage import new_work_folder
from spendloom.sources.tables import read_ledger

GOING_OUT_BY_CARD = LedgerFilter(
    payment_methods=("Bank Card",),
    categories=("Eating Out", "Leisure"),
    start=date(2025, 1, 1),
    end=date(2025, 6, 30),
)


def calendar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for the full calendar years spanned by the ledger."""
    return periods.calendar_table(read_ledger(spark, data_dir))


def calendar_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend and active accounts across all ledgers for every calendar day."""
    return periods.calendar_daily_spend(read_ledger(spark, data_dir))


def monthly_burn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's average spend per active month."""
    return measures.monthly_burn_rate(read_ledger(spark, data_dir))


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's total spend with its budget, counting each monthly budget once."""
    return measures.budget_variance(read_ledger(spark, data_dir))


def days_until_budget_exceeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the days until the monthly budget is exceeded, as of each day with spend."""
    return measures.days_until_budget_exceeded(read_ledger(spark, data_dir))


def mom_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's monthly spend with the previous calendar month."""
    return periods.mom_change(read_ledger(spark, data_dir))


def cumulative_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's running and year-to-date totals for every calendar day."""
    return periods.cumulative_spending(read_ledger(spark, data_dir))


def ytd_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's running and year-to-date totals at every calendar month end."""
    return periods.cumulative_spending(
        read_ledger(spark, data_dir), ACCOUNT_CATEGORY, "month"
    )


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of spend per account and month."""
    return measures.category_share(read_ledger(spark, data_dir), ACCOUNT_MONTH)


def vendor_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the measures per account and vendor, as in a report filtered to one vendor."""
    return measures.evaluate_measures(
        read_ledger(spark, data_dir), ["account_id", "vendor"]
    )


def sliced_measures(
    spark: SparkSession, data_dir: str, ledger_filter: LedgerFilter = GOING_OUT_BY_CARD
) -> DataFrame:
    """Evaluate the monthly measures with a report filter applied."""
    return measures.sliced_measures(read_ledger(spark, data_dir), ledger_filter)


def kpi_card_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return formatted KPI card labels for each account's latest month."""
    return measures.kpi_card_labels(read_ledger(spark, data_dir))


def measure_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date table and all eleven measures by month and year, and return the measures."""
    output_dir = new_work_folder(spark, "measures")
    return analytics.measure_model(read_ledger(spark, data_dir), output_dir)["measures"]
