"""Ledger profiling and data quality checks for issues that would distort the reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.dates import days_late
from spendloom.functions.money import (
    cast_to_total,
    coalesce_zero,
    safe_divide,
    total,
    sum_where,
)
from spendloom.operators.anomalies import amount_statistics
from spendloom.operators.ledger import is_usable, filter_usable_rows
from spendloom.operators.reports import spend_rank_order
from spendloom.operators.summaries import (
    ACCOUNT,
    ACCOUNT_CATEGORY,
    ACCOUNT_MONTH,
    as_summary,
)
from spendloom.plans.groups import rank_within
from spendloom.plans.lineage import materialize
from spendloom.plans.lookup import attach
from spendloom.policy import LATE_AFTER_DAYS


def ledger_quality_profile(
    ledger: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Count null values and duplicate, unusable, refund and late-arriving rows per account."""
    checks = {
        "null_dates": F.isnull("txn_date"),
        "null_categories": F.isnull("category"),
        "null_vendors": F.isnull("vendor"),
        "null_amounts": F.isnull("amount"),
        "null_methods": F.isnull("payment_method"),
        "null_budgets": F.isnull("budget_allocated"),
        "unusable_rows": ~is_usable(),
        "refund_rows": F.col("amount") < 0,
        "late_rows": days_late() > late_after_days,
    }
    counts = ledger.groupBy(*ACCOUNT).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
    )
    # Count duplicates separately so that the only ledger-sized shuffle carries just the ID columns.
    duplicate_counts = (
        ledger.groupBy(*ACCOUNT, "transaction_id")
        .agg((F.count("*") - 1).alias("extra"))
        .filter(F.col("extra") > 0)
        .groupBy(*ACCOUNT)
        .agg(F.sum("extra").alias("repeated_rows"))
    )
    return counts.join(duplicate_counts, [*ACCOUNT], "left").select(
        *ACCOUNT,
        "row_count",
        coalesce_zero("repeated_rows").alias("repeated_rows"),
        *checks,
    )


def month_restatements(ledger: DataFrame) -> DataFrame:
    """Return monthly totals that changed after month end because of late-arriving rows."""
    days_after_close = days_late("posted_at", F.last_day("month_start"))
    is_late = days_after_close > 0
    monthly_totals = (
        as_summary(ledger)
        .groupBy(*ACCOUNT_MONTH)
        .agg(
            sum_where(~is_late, "amount").alias("spent_at_close"),
            F.count_if(is_late).alias("late_txns"),
            sum_where(is_late, "amount").alias("late_spent"),
            total("amount").alias("spent"),
            F.max(days_after_close).alias("days_open"),
        )
    )
    return monthly_totals.filter(F.col("late_txns") > 0)


def double_charges(ledger: DataFrame, min_routine_days: int = 3) -> DataFrame:
    """Find duplicate charges: matching purchases on the same day with different transaction IDs.

    Purchases match on category, vendor, payment method and amount. Fixed-price purchases such as
    transit fares can legitimately repeat within a day, so a purchase that the account makes on at
    least ``min_routine_days`` days is flagged ``is_routine`` and its ``overpaid`` amount is 0.
    """
    purchase_keys = [*ACCOUNT_CATEGORY, "vendor", "amount"]
    daily_charges = (
        filter_usable_rows(ledger)
        .filter(F.isnotnull("vendor") & (F.col("amount") > 0))
        .groupBy(*purchase_keys, "payment_method", "txn_date")
        .agg(
            F.count_distinct("transaction_id").alias("charges"),
            F.min("transaction_id").alias("first_transaction_id"),
        )
    )
    # Whether a purchase is routine does not depend on the payment method, so the window omits it.
    days_at_price = F.size(
        F.collect_set("txn_date").over(Window.partitionBy(*purchase_keys))
    )
    extra_charges = F.when(F.col("is_routine"), 0).otherwise(F.col("charges") - 1)
    return (
        daily_charges.withColumn("days_at_price", days_at_price.cast("bigint"))
        .filter(F.col("charges") > 1)
        .withColumn("is_routine", F.col("days_at_price") >= min_routine_days)
        .withColumn("overpaid", cast_to_total(F.col("amount") * extra_charges))
    )


def spelling_variants(ledger: DataFrame) -> DataFrame:
    """Find labels that differ from the most common spelling only in case, spacing or Unicode form.

    Runs of Unicode whitespace are collapsed to one space and trimmed before comparison. Reports
    match text exactly, so a variant's rows are missing from the canonical label's totals.
    """
    label_columns = ["category", "vendor", "payment_method"]
    normalized = F.regexp_replace("spelling", r"\p{IsWhite_Space}+", " ")
    spellings = materialize(
        filter_usable_rows(ledger)
        .unpivot(["amount"], label_columns, "field", "spelling")
        .filter(F.isnotnull("spelling"))
        .groupBy("field", "spelling")
        .agg(F.count("*").alias("txns"), total("amount").alias("spent"))
        .withColumn("word", F.collate(F.trim(normalized), "UNICODE_CI"))
    )
    most_common = F.min_by("spelling", F.struct(-F.col("txns"), "spelling"))
    canonical = spellings.groupBy("field", "word").agg(
        most_common.alias("usual_spelling")
    )
    matched = attach(spellings, canonical, ["field", "word"])
    return matched.filter(F.col("spelling") != F.col("usual_spelling")).drop("word")


def dataset_summary(ledger: DataFrame) -> DataFrame:
    """Return size, date range, spend and exact distinct counts per account and overall.

    The overall row has a null account. A single scan aggregates to each account's distinct months,
    categories and vendors, which are then rolled up across accounts and counted.
    """
    dimensions = ["month_start", "category", "vendor"]
    aggregates = [
        F.sum("txns").alias("txns"),
        total("spent").alias("spent"),
        F.bit_or("day_mask").alias("day_mask"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    txn_date = F.col("txn_date")
    distinct_values = (
        as_summary(ledger)
        .withColumns({"first_date": txn_date, "last_date": txn_date})
        .groupingSets(
            [[*ACCOUNT, dimension] for dimension in dimensions], *ACCOUNT, *dimensions
        )
        .agg(*aggregates)
        .groupingSets([[*ACCOUNT, *dimensions], dimensions], *ACCOUNT, *dimensions)
        .agg(*aggregates)
    )
    is_month = F.isnotnull("month_start")
    txns = F.sum(F.when(is_month, F.col("txns")))
    spent = sum_where(is_month, "spent")
    return distinct_values.groupBy(*ACCOUNT).agg(
        txns.alias("txns"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        spent.alias("spent"),
        safe_divide(spent, txns).alias("avg_transaction"),
        F.sum(F.when(is_month, F.bit_count("day_mask"))).alias("spend_days"),
        F.count("month_start").alias("months"),
        F.count("category").alias("categories"),
        F.count("vendor").alias("vendors"),
    )


def category_summary(ledger: DataFrame) -> DataFrame:
    """Return the count, sum, mean and standard deviation of amounts per account and category."""
    return amount_statistics(filter_usable_rows(ledger), ACCOUNT_CATEGORY).select(
        *ACCOUNT_CATEGORY,
        "txns",
        "spent",
        F.col("mean").alias("cat_mean"),
        F.col("deviation").alias("cat_std"),
        rank_within(ACCOUNT, *spend_rank_order("category")).alias("spend_rank"),
    )
