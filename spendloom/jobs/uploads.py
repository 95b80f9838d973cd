"""Persisted per-account ledgers, each fully overwritten when a newer CSV file is uploaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendloom.functions.money import coalesce_zero, total
from spendloom.operators.summaries import ACCOUNT
from spendloom.plans.lineage import materialize
from spendloom.plans.lookup import attach
from spendloom.sources.batches import BatchTable
from spendloom.sources.schemas import (
    STATEMENT_SCHEMA,
    STATEMENT_FILES_SCHEMA,
    STATEMENT_LINES_SCHEMA,
)
from spendloom.sources.statements import validate_lines, good_lines
from spendloom.sources.storage import join_path

_STATE_SCHEMA = StructType(
    [
        STATEMENT_FILES_SCHEMA["account_id"],
        STATEMENT_FILES_SCHEMA["file_id"],
        STATEMENT_LINES_SCHEMA["line_no"],
        *STATEMENT_SCHEMA,
    ]
)


class UploadedLedgers:
    """Stores the transactions from each account's latest upload, plus the full upload history.

    In addition to its lines, each file writes a marker row with a null ``line_no``, so that a file
    with no valid lines still overwrites the account's previous rows.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.uploads, self.ledgers = (
            BatchTable(spark, join_path(output, name), schema, bucket="account_id")
            for name, schema in (
                ("uploads", STATEMENT_FILES_SCHEMA),
                ("ledgers", _STATE_SCHEMA),
            )
        )

    def load(self, batch_id: int, files: DataFrame, lines: DataFrame) -> None:
        """Load a batch, skipping already loaded files and lines from files outside the batch."""
        if self.ledgers.is_done(batch_id):
            return
        existing_files = self.uploads.read_matching(files, ACCOUNT, before=batch_id)
        new_files = materialize(
            files.join(existing_files, "file_id", "left_anti").distinct()
        )
        self.uploads.append(batch_id, new_files)

        latest_files = get_latest_uploads(
            existing_files.union(new_files.select(existing_files.columns))
        ).drop("replaced_files")
        files_to_load = materialize(
            latest_files.join(new_files, "file_id", "left_semi")
        )
        matched_lines = attach(lines, files_to_load, ["file_id"]).filter(
            F.isnotnull("account_id")
        )
        rows = good_lines(validate_lines(matched_lines)).unionByName(
            files_to_load, allowMissingColumns=True
        )
        self.ledgers.upsert(batch_id, rows, ACCOUNT, cleared=files_to_load)

    def transactions(self) -> DataFrame:
        """Return the stored transactions for all accounts."""
        return self.ledgers.read().filter(F.isnotnull("line_no"))

    def status(self) -> DataFrame:
        """Return each account's current file, replaced file count and ledger statistics."""
        ledger_stats = (
            self.ledgers.read()
            .groupBy(*ACCOUNT, "file_id")
            .agg(
                F.count("line_no").alias("txns"),
                coalesce_zero(total("amount")).alias("spent"),
                F.min("txn_date").alias("first_date"),
                F.max("txn_date").alias("last_date"),
            )
        )
        return get_latest_uploads(self.uploads.read()).join(
            ledger_stats, [*ACCOUNT, "file_id"]
        )


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return each account's latest upload (highest id breaks ties) and replaced file count."""
    return uploads.groupBy(*ACCOUNT).agg(
        F.max_by("file_id", F.struct("uploaded_at", "file_id")).alias("file_id"),
        (F.count("*") - 1).alias("replaced_files"),
    )
