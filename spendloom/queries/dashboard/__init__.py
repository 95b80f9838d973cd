"""Dashboard tile queries for each payment-method filter option."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.jobs import analytics
from spendloom.operators import dashboard
from spendloom.sources.storage import new_work_folder
from spendloom.sources.tables import read_ledger, read_table


def payment_method_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's filter options: All, then its payment methods in order."""
    return dashboard.payment_method_options(read_ledger(spark, data_dir))


def monthly_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend per filter option, aligned to the account's shared month axis."""
    return dashboard.monthly_by_payment(read_ledger(spark, data_dir))


def category_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category spend and share per filter option, in the unfiltered category order."""
    return dashboard.category_by_payment(read_ledger(spark, data_dir))


def heatmap_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend by category and weekday per filter option."""
    return dashboard.heatmap_by_payment(read_ledger(spark, data_dir))


def top_vendors_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vendors per filter option."""
    return dashboard.top_vendors_by_payment(read_ledger(spark, data_dir))


def dashboard_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all four tiles and the budget line per account and filter option."""
    plans = read_table(spark, data_dir, "budget_plans")
    output_dir = new_work_folder(spark, "dashboard")
    tiles = analytics.dashboard_data(read_ledger(spark, data_dir), plans, output_dir)
    return analytics.build_tile_points(tiles)
