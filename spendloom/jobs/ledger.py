"""Jobs that clean, load and publish the ledger."""

from functools import partial

from pyspark.sql import DataFrame

from spendloom.functions.dates import month_label, month_start
from spendloom.operators.ledger import (
    deduplicate_transactions,
    number_transactions,
    unusable_rows,
    filter_usable_rows,
)
from spendloom.plans.lineage import cached
from spendloom.plans.lookup import attach
from spendloom.plans.parts import small_tasks
from spendloom.sources.ledger_csv import read_export, write_export
from spendloom.sources.outputs import run_concurrently, write_table, write_tables
from spendloom.sources.schemas import STATEMENT_SCHEMA
from spendloom.sources.statements import bad_lines, validate_lines, good_lines


def clean_ledger(ledger: DataFrame, output: str) -> dict[str, DataFrame]:
    """Deduplicate transactions into ``ledger``, partitioned by month; quarantine invalid rows."""
    valid_df = deduplicate_transactions(filter_usable_rows(ledger)).select(
        *ledger.columns, month_start("txn_date").alias("month_start"), "copies"
    )
    # Rebalance so that tasks don't each write a file per month. Large months are still split.
    valid_df = valid_df.hint("rebalance", "month_start")
    invalid_df = unusable_rows(deduplicate_transactions(ledger))
    clean_df, quarantine_df = run_concurrently(
        ledger.sparkSession,
        partial(write_table, valid_df, output, "ledger", partition_by=["month_start"]),
        partial(write_table, invalid_df, output, "quarantine"),
    )
    return {"ledger": clean_df, "quarantine": quarantine_df}


def load_statements(
    lines: DataFrame, files: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Write valid statement lines to ``transactions`` and invalid ones to ``quarantine``."""
    id_cols = ["file_id", "line_no", "account_id"]
    account_lines = attach(lines, files.select("file_id", "account_id"), ["file_id"])
    with cached(
        validate_lines(account_lines.select(*id_cols, "line_text"))
    ) as validated_df:
        transactions = good_lines(validated_df).select(
            *id_cols,
            *STATEMENT_SCHEMA.names,
            month_start("txn_date").alias("month_start"),
            month_label("txn_date").alias("month_label"),
        )
        quarantine_df = bad_lines(validated_df).select(*id_cols, "reason", "line_text")
        return write_tables(
            {"transactions": transactions, "quarantine": quarantine_df}, output
        )


def export_ledger(ledger: DataFrame, output: str, compression: str = "none") -> str:
    """Number the transactions, write them as CSV to ``ledger_csv``, and return its path."""
    with small_tasks(ledger.sparkSession, ledger.count()):
        return write_export(number_transactions(ledger), output, compression)


def publish_ledger(
    ledger: DataFrame, output: str, compression: str = "none"
) -> DataFrame:
    """Number the transactions, write them as CSV to ``ledger_csv``, and read that back."""
    export_ledger(ledger, output, compression)
    return read_export(ledger.sparkSession, output)
