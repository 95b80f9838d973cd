"""Queries for profiling, cleaning, loading, publishing and maintaining the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.jobs import refresh
from spendloom.jobs.corrections import CorrectedLedger
from spendloom.jobs.csv_analysis import Uploads, analyse_csv, monthly_overview
from spendloom.jobs.ledger import (
    clean_ledger,
    export_ledger,
    load_statements,
    publish_ledger,
)
from spendloom.jobs.monthly_summary import MonthlySummary
from spendloom.jobs.uploads import UploadedLedgers
from spendloom.operators import quality
from spendloom.sources.statements import rejected_lines
from spendloom.sources.storage import new_work_folder
from spendloom.sources.tables import read_ledger, read_table


def _read_uploads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = read_table(spark, data_dir, "statement_lines")
    return lines, read_table(spark, data_dir, "statement_files")


def ledger_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each account's missing values, duplicates, refunds and late-arriving rows."""
    return quality.ledger_quality_profile(read_ledger(spark, data_dir))


def month_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals restated by rows that arrived after month end."""
    return quality.month_restatements(read_ledger(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical purchases charged more than once on the same day, as refund candidates."""
    return quality.double_charges(read_ledger(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelt categories, vendors and payment methods to their canonical spelling."""
    return quality.spelling_variants(read_ledger(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row count, date range, spend and exact distinct counts, per ledger and overall."""
    return quality.dataset_summary(read_ledger(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, total, mean and dispersion of amounts per account and category."""
    return quality.category_summary(read_ledger(spark, data_dir))


def ledger_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated valid transactions, and quarantine the rest."""
    return clean_ledger(read_ledger(spark, data_dir), new_work_folder(spark, "clean"))[
        "ledger"
    ]


def ledger_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return valid uploaded lines as typed rows, and quarantine invalid lines."""
    output_dir = new_work_folder(spark, "statements")
    return load_statements(*_read_uploads(spark, data_dir), output_dir)["transactions"]


def ledger_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploaded lines that fail validation, with the rejection reason and account."""
    return rejected_lines(*_read_uploads(spark, data_dir))


def ledger_csv_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the numbered transactions as CSV and read them back."""
    return publish_ledger(
        read_ledger(spark, data_dir), new_work_folder(spark, "publish")
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ledger, build all downstream outputs, and return each stage's control totals."""
    output_dir = new_work_folder(spark, "refresh")
    refresh.full_refresh(spark, data_dir, output_dir)
    return refresh.control_totals(spark, output_dir)


def csv_ledger_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse the published export and the uploads against budget plans; return both by month."""
    plans = read_table(spark, data_dir, "budget_plans")

    def analyse_source(source_name: str, source: str | Uploads) -> DataFrame:
        output_dir = new_work_folder(spark, f"{source_name}-analysis")
        analyse_csv(source, plans, output_dir)
        return monthly_overview(spark, output_dir).select(
            F.lit(source_name).alias("source"), "*"
        )

    export_path = export_ledger(
        read_ledger(spark, data_dir), new_work_folder(spark, "publish"), "gzip"
    )
    published_df = analyse_source("published", export_path)
    return published_df.union(
        analyse_source("uploaded", Uploads(*_read_uploads(spark, data_dir)))
    )
