"""Classification and clustering queries based on historical transactions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendloom.models import categories, overspend, segments
from spendloom.sources.tables import read_ledger

TRAINING_CUTOFF = date(2025, 9, 1)


def category_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict a category for each transaction that is uncategorized or posted since the cutoff."""
    return categories.predict_categories(read_ledger(spark, data_dir), cutoff)


def overspend_risk(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability, after day 10, that a category ends the month >10% over budget."""
    return overspend.predict_overspend_risk(
        overspend.build_overspend_cases(read_ledger(spark, data_dir)), cutoff
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five segments by the composition of their variable spend."""
    return segments.segment_accounts(
        segments.build_spending_profiles(read_ledger(spark, data_dir))
    )
