"""Rankings, comparisons and approximate aggregates across all accounts."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators import population, sketches
from spendloom.sources.tables import read_ledger


def vendor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all vendors by spend, with their average transaction amount."""
    return population.vendor_ranking(read_ledger(spark, data_dir))


def category_peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's monthly spend percentile among all accounts that use the category."""
    return population.category_peer_percentiles(read_ledger(spark, data_dir))


def measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and budget for every combination of month, category and payment filters."""
    return population.measure_cube(read_ledger(spark, data_dir))


def approx_vendor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct account count for each vendor, per month and overall."""
    return sketches.approx_vendor_reach(read_ledger(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of transaction amounts per category and month."""
    return sketches.approx_amount_quantiles(read_ledger(spark, data_dir))


def approx_frequent_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendors that account for at least 1% of a category's transactions."""
    return sketches.approx_frequent_vendors(read_ledger(spark, data_dir))
