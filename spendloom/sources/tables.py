"""Readers for a data directory, which stores each input table as ``<name>.parquet``."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.columns import ColumnLike, to_column
from spendloom.functions.money import AMOUNT_TYPE
from spendloom.sources import schemas
from spendloom.sources.storage import join_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, either a Parquet file or a directory of them."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw transactions, including duplicates and rows with missing values."""
    return read_table(spark, data_dir, "spend_ledger")


def to_ledger(df: DataFrame, **column_mapping: ColumnLike) -> DataFrame:
    """Conform a DataFrame of transactions to the ledger schema.

    ``column_mapping`` gives the source column or expression for each ledger column that ``df``
    lacks. Vendor, payment method, budget and posting time default to null if missing and unmapped.
    """
    unknown_columns = sorted(set(column_mapping) - set(schemas.LEDGER_SCHEMA.names))
    if unknown_columns:
        raise ValueError(f"not ledger columns: {', '.join(unknown_columns)}")
    optional_columns = ("vendor", "payment_method", "budget_allocated", "posted_at")
    null_defaults = {
        name: F.lit(None) for name in optional_columns if name not in df.columns
    }
    column_exprs = {**null_defaults, **column_mapping}
    return df.select(
        *(
            to_column(column_exprs.get(field.name, field.name))
            .cast(field.dataType)
            .alias(field.name)
            for field in schemas.LEDGER_SCHEMA
        )
    )


def uniform_budget_plans(
    accounts_df: DataFrame, budgets: Mapping[str, Decimal | int]
) -> DataFrame:
    """Build ``budget_plans`` rows that give every account the same monthly budget per category."""
    budget_structs = [
        F.struct(
            F.lit(category).alias("category"),
            F.lit(budget).cast(AMOUNT_TYPE).alias("monthly_budget"),
        )
        for category, budget in budgets.items()
    ]
    return (
        accounts_df.select("account_id")
        .distinct()
        .select("account_id", F.inline(F.array(*budget_structs)))
    )
