"""End-to-end analysis of a CSV ledger against a user-supplied budget plan."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.dates import month_start
from spendloom.jobs import analytics
from spendloom.jobs.uploads import get_latest_uploads
from spendloom.operators.summaries import ACCOUNT, ACCOUNT_MONTH
from spendloom.plans.lineage import cached
from spendloom.plans.lookup import attach
from spendloom.plans.parts import small_tasks
from spendloom.sources.ledger_csv import read_records
from spendloom.sources.outputs import write_tables
from spendloom.sources.schemas import STATEMENT_SCHEMA
from spendloom.sources.statements import (
    bad_lines,
    validate_fields,
    validate_lines,
    good_lines,
)
from spendloom.sources.storage import join_path
from spendloom.sources.tables import to_ledger


class Uploads(NamedTuple):
    """Uploaded files, represented by the ``statement_lines`` and ``statement_files`` tables."""

    lines: DataFrame
    files: DataFrame


def analyse_csv(source: str | Uploads, plans: DataFrame, output: str) -> None:
    """Build the reports, anomalies, forecasts and dashboard data from CSV ledgers.

    ``source`` is either a path (a published export or one person's seven-column CSV) or an
    ``Uploads``, in which case only each account's latest upload is used. Valid records go to
    ``ledger`` and invalid ones to ``quarantine``. ``plans`` has ``category`` and
    ``monthly_budget`` columns; without an ``account_id`` column it applies to every account.
    A rerun overwrites all outputs.
    """
    if isinstance(source, Uploads):
        latest_files = get_latest_uploads(source.files).select("file_id", "account_id")
        lines = attach(source.lines, latest_files, ["file_id"]).filter(
            F.isnotnull("account_id")
        )
        records = validate_lines(lines).withColumnRenamed("line_no", "position")
    else:
        records = validate_fields(read_records(plans.sparkSession, source))

    id_cols = ["account_id", "position"]
    records = records.select(
        *id_cols, *STATEMENT_SCHEMA.names, "status", "reason", "line_text"
    )
    with small_tasks(records.sparkSession), cached(records) as validated_df:
        tables = {
            "ledger": to_ledger(good_lines(validated_df), transaction_id="position"),
            "quarantine": bad_lines(validated_df).select(
                *id_cols, "reason", "line_text"
            ),
        }
        ledger = write_tables(tables, output)["ledger"]
    analytics.analyse_ledger(ledger, plans, output)


def monthly_overview(spark: SparkSession, output: str) -> DataFrame:
    """Summarise ``analyse_csv`` outputs per account and month, with budgets and anomaly counts."""

    def read_output(*path_parts: str) -> DataFrame:
        return spark.read.parquet(join_path(output, *path_parts))

    def count_by_month(df: DataFrame, count_col: str) -> DataFrame:
        month = month_start("txn_date").alias("month_start")
        return df.groupBy(*ACCOUNT, month).agg(F.count("*").alias(count_col))

    # Flagged transactions are deduplicated, so semi-join the ledger to count every matching record.
    join_keys = [*ACCOUNT, "transaction_id", "txn_date", "category", "amount"]
    txn_flags, day_flags = (
        read_output("anomalies", name)
        for name in ("flagged_transactions", "flagged_days")
    )
    flagged_txns = read_output("ledger").join(txn_flags, join_keys, "left_semi")
    plan_totals = (
        read_output("dashboard", "budget")
        .filter("is_all")
        .select(*ACCOUNT, "plan_total")
    )
    return (
        read_output("report", "trend")
        .join(plan_totals, [*ACCOUNT])
        .join(count_by_month(flagged_txns, "flagged_txns"), [*ACCOUNT_MONTH], "left")
        .join(count_by_month(day_flags, "flagged_days"), [*ACCOUNT_MONTH], "left")
        .fillna(0, ["flagged_txns", "flagged_days"])
    )
