"""Detection of recurring monthly bills from payment intervals rather than category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.money import total
from spendloom.operators.ledger import filter_usable_rows
from spendloom.operators.summaries import ACCOUNT, ACCOUNT_CATEGORY
from spendloom.plans.groups import top_k
from spendloom.plans.lookup import attach

_BILL_KEY = [*ACCOUNT_CATEGORY, "vendor"]


def recurring_bills(
    ledger: DataFrame,
    min_gap_days: int = 25,
    max_gap_days: int = 35,
    min_monthly_gaps: int = 3,
    min_monthly_share: float = 0.5,
) -> DataFrame:
    """Find vendors paid roughly monthly per account and category, with last charge and next due date.

    A charge is a positive transaction with a vendor; duplicates count once. Monthly gaps must number
    at least ``min_monthly_gaps`` and make up at least ``min_monthly_share`` of all gaps between
    consecutive charges, including 0-day gaps. A bill ``is_active`` while the account's latest
    transaction is at most ``max_gap_days`` after its last charge.
    """
    rows = filter_usable_rows(ledger)
    charges = (
        rows.filter(F.isnotnull("vendor") & (F.col("amount") > 0))
        .select(*_BILL_KEY, "txn_date", "transaction_id", "amount")
        .distinct()
    )
    # Pre-aggregate charges by day, so each bill's window partition has at most one row per date.
    previous_date = F.lag("txn_date").over(
        Window.partitionBy(*_BILL_KEY).orderBy("txn_date")
    )
    monthly_bills = (
        charges.groupBy(*_BILL_KEY, "txn_date")
        .count()
        .withColumn("gap", F.datediff("txn_date", previous_date))
        .groupBy(*_BILL_KEY)
        .agg(
            F.sum("count").alias("charges"),
            F.count_if(F.col("gap").between(min_gap_days, max_gap_days)).alias(
                "monthly_gaps"
            ),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
        )
        .filter(F.col("monthly_gaps") >= min_monthly_gaps)
        .filter(F.try_divide("monthly_gaps", F.col("charges") - 1) >= min_monthly_share)
    )

    is_last = F.col("recency") == 1
    amount = F.col("amount")
    prices = (
        top_k(
            charges,
            _BILL_KEY,
            [F.desc("txn_date"), F.desc("transaction_id")],
            2,
            "recency",
        )
        .groupBy(*_BILL_KEY)
        .agg(
            F.max(F.when(is_last, amount)).alias("last_amount"),
            total(F.when(is_last, amount).otherwise(-amount)).alias("price_change"),
        )
    )
    account_activity = rows.groupBy(*ACCOUNT).agg(
        F.max("txn_date").alias("latest"), F.count("*").alias("n")
    )
    return (
        attach(
            monthly_bills.join(prices, _BILL_KEY), account_activity, ACCOUNT, weight="n"
        )
        .withColumn("next_due", F.add_months("last_date", 1))
        .withColumn("is_active", F.datediff("latest", "last_date") <= max_gap_days)
        .drop("latest", "n")
    )
