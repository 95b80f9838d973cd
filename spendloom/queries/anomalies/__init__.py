"""Anomaly detection queries for transactions and daily spend."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.jobs import analytics
from spendloom.jobs.revisions import RevisedAlerts
from spendloom.operators import anomalies, masking
from spendloom.operators.ledger import pool_accounts
from spendloom.sources.storage import new_work_folder
from spendloom.sources.tables import read_ledger, read_table


def transaction_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions more than 2.5 standard deviations above the account's category mean."""
    return anomalies.transaction_anomalies(read_ledger(spark, data_dir))


def pooled_transaction_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that are anomalous for their category across all accounts."""
    return anomalies.transaction_anomalies(
        read_ledger(spark, data_dir), by=["category"]
    )


def vendor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges far above what the account normally pays the same vendor."""
    return anomalies.vendor_anomalies(read_ledger(spark, data_dir))


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's ten most anomalous transactions, with short labels."""
    return anomalies.top_anomalies(transaction_anomalies(spark, data_dir))


def anomaly_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each flagged transaction as an aligned text line for a message to the account owner."""
    return anomalies.format_review_lines(transaction_anomalies(spark, data_dir))


def masked_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find masked outliers by rerunning the transaction detector with earlier outliers removed."""
    return masking.masked_outliers(read_ledger(spark, data_dir))


def daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each spending day against the account's previous 14 spending days."""
    return anomalies.daily_scores(read_ledger(spark, data_dir))


def pooled_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score daily spend pooled across all accounts against the previous 14 spending days."""
    return anomalies.daily_scores(pool_accounts(read_ledger(spark, data_dir))).drop(
        "account_id"
    )


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days over two standard deviations above baseline, most anomalous first per account."""
    return anomalies.flagged_days(daily_scores(spark, data_dir))


def cluster_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify flagged days by whether a single anomalous transaction explains them."""
    return anomalies.cluster_days(read_ledger(spark, data_dir))


def overspend_from_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify over-budget months by whether anomalous transactions explain the overspend."""
    return anomalies.overspend_from_anomalies(read_ledger(spark, data_dir))


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each detector would raise at five thresholds."""
    return anomalies.threshold_sweep(read_ledger(spark, data_dir))


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both detectors' output tables and return all their flags, ranked per account."""
    output_dir = new_work_folder(spark, "anomalies")
    tables = analytics.anomaly_report(read_ledger(spark, data_dir), output_dir)
    return anomalies.rank_flags(tables["flagged_transactions"], tables["flagged_days"])
