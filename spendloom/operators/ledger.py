"""Filtering, deduplication and numbering of ledger rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.plans.running import number_rows
from spendloom.policy import FIXED_COSTS
from spendloom.sources.ledger_csv import LABEL_PREFIX, parse_label_number
from spendloom.sources.schemas import PURCHASE_COLUMNS
from spendloom.sources.tables import to_ledger

# Rows with a null in any of these columns cannot be used in any report.
REQUIRED_COLUMNS = ("txn_date", "category", "amount")


def is_usable() -> Column:
    """Check that the date, category and amount are all non-null."""
    return reduce(and_, map(F.isnotnull, REQUIRED_COLUMNS))


def filter_usable_rows(ledger: DataFrame) -> DataFrame:
    """Return rows with all required columns populated, including duplicates and refunds."""
    return ledger.filter(is_usable())


def unusable_rows(ledger: DataFrame) -> DataFrame:
    """Return rows with null required columns, listing those columns in ``missing_fields``."""
    missing = F.array(*(F.when(F.isnull(name), name) for name in REQUIRED_COLUMNS))
    return ledger.filter(~is_usable()).withColumn(
        "missing_fields", F.array_compact(missing)
    )


def deduplicate_transactions(ledger: DataFrame) -> DataFrame:
    """Return one row per transaction, with its occurrence count in ``copies``.

    Duplicates are exact, so grouping by all columns lets partial aggregation combine them before
    the shuffle.
    """
    return ledger.groupBy(*ledger.columns).agg(F.count("*").alias("copies"))


def is_fixed_cost(fixed: Sequence[str] = FIXED_COSTS) -> Column:
    """Check whether the category exactly matches one of the fixed-cost categories."""
    return F.isnotnull("category") & F.col("category").isin(list(fixed))


def exclude_fixed_costs(df: DataFrame, fixed: Sequence[str] = FIXED_COSTS) -> DataFrame:
    """Keep only variable-cost rows."""
    return df.filter(~is_fixed_cost(fixed))


def pool_accounts(ledger: DataFrame, account_id: int = 0) -> DataFrame:
    """Assign all rows to a single account so that spend analyses cover every account.

    Budgets cannot be pooled this way, since a ledger has only one per category and month. To sum
    them across accounts, evaluate the measures with a ``by`` that omits ``account_id``.
    """
    return ledger.withColumn("account_id", F.lit(account_id).cast("bigint"))


@dataclass(frozen=True)
class LedgerFilter:
    """Filters for a report page. A filter set to ``None`` matches all rows, including nulls."""

    payment_methods: Sequence[str] | None = None
    categories: Sequence[str] | None = None
    vendors: Sequence[str] | None = None
    start: date | None = None
    end: date | None = None

    def condition(self) -> Column:
        """Build the combined filter predicate. The start and end dates are inclusive."""
        allowed_values = {
            "payment_method": self.payment_methods,
            "category": self.categories,
            "vendor": self.vendors,
        }
        predicates = [
            F.col(name).isin(list(values))
            for name, values in allowed_values.items()
            if values is not None
        ]
        if self.start:
            predicates.append(F.col("txn_date") >= self.start)
        if self.end:
            predicates.append(F.col("txn_date") <= self.end)
        return reduce(and_, predicates, F.lit(True))


def filter_ledger(ledger: DataFrame, ledger_filter: LedgerFilter) -> DataFrame:
    """Return the rows that match the filter."""
    return ledger.filter(ledger_filter.condition())


def number_transactions(ledger: DataFrame) -> DataFrame:
    """Label each account's usable rows ``TXN-0001``, ``TXN-0002`` ... in date order.

    Each duplicate row gets its own number.
    """
    usable_df = filter_usable_rows(ledger).select(
        "account_id", "transaction_id", *PURCHASE_COLUMNS
    )
    numbered_df = number_rows(
        usable_df, ["account_id"], ["txn_date", "transaction_id"], "number"
    )
    digits = F.col("number").cast("string")
    padded = F.when(F.length(digits) < 4, F.lpad(digits, 4, "0")).otherwise(digits)
    label = F.concat(F.lit(LABEL_PREFIX), padded)
    return numbered_df.select("account_id", label.alias("txn_label"), *PURCHASE_COLUMNS)


def numbered_to_ledger(numbered_df: DataFrame) -> DataFrame:
    """Convert labelled CSV rows back to a ledger, with IDs that are unique within each account."""
    return to_ledger(numbered_df, transaction_id=parse_label_number("txn_label"))
