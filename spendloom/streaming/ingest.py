"""Streaming ingestion jobs for the transaction feed and uploaded statement lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendloom.functions.dates import days_late
from spendloom.functions.money import coalesce_zero, total
from spendloom.operators.ledger import unusable_rows, filter_usable_rows
from spendloom.sources import statements
from spendloom.sources.outputs import run_concurrently
from spendloom.sources.schemas import (
    LEDGER_SCHEMA,
    STATEMENT_SCHEMA,
    STATEMENT_LINES_SCHEMA,
)
from spendloom.streaming.base import LedgerStream, StreamJob


def _extend_schema(schema: StructType, columns_ddl: str) -> StructType:
    return StructType([*schema, *StructType.fromDDL(columns_ddl)])


class LedgerIngest(LedgerStream):
    """Appends each transaction exactly once: to ``ledger`` if usable, else to ``quarantine``."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.ledger = self.table(
            "ledger", _extend_schema(LEDGER_SCHEMA, "days_late int"), month="posted_at"
        )
        quarantine_schema = _extend_schema(
            LEDGER_SCHEMA, "missing_fields array<string>"
        )
        self.quarantine = self.table("quarantine", quarantine_schema, month="posted_at")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Together the two tables contain every ingested ID, so deduplication needs no extra state.
        new_df = self.first_deliveries(batch_df, batch_id, self.ledger, self.quarantine)
        self.absorb(new_df, batch_id, in_place=self.ledger.fills_files(batch_df))

    def absorb(self, new_df: DataFrame, batch_id: int, in_place: bool = False) -> None:
        usable_df = filter_usable_rows(new_df).withColumn("days_late", days_late())
        run_concurrently(
            self.spark,
            partial(self.ledger.append, batch_id, usable_df, in_place),
            partial(self.quarantine.append, batch_id, unusable_rows(new_df)),
        )

    def result(self) -> DataFrame:
        return self.ledger.read()


class StatementLoad(StreamJob):
    """Loads uploaded statement lines and maintains per-file totals.

    Valid lines are appended to ``transactions`` and invalid lines to ``quarantine``. Lines are
    deduplicated on ``file_id`` and ``line_id``, so distinct lines with identical text all count.
    """

    schema = STATEMENT_LINES_SCHEMA
    identity = ("file_id", "line_id")
    identity_layout = {"bucket": "file_id"}

    _COUNTS = {
        "skipped_lines": statements.SKIPPED,
        "good_lines": statements.GOOD,
        "bad_lines": statements.BAD,
    }

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        line_key_schema = StructType(
            [STATEMENT_LINES_SCHEMA["file_id"], STATEMENT_LINES_SCHEMA["line_no"]]
        )
        self.transactions = self.table(
            "transactions",
            StructType([*line_key_schema, *STATEMENT_SCHEMA]),
            bucket="file_id",
        )
        quarantine_schema = _extend_schema(
            line_key_schema, "reason string, line_text string"
        )
        self.quarantine = self.table("quarantine", quarantine_schema, bucket="file_id")
        counts_ddl = ", ".join(f"{name} bigint" for name in self._COUNTS)
        self.status = self.table(
            "status",
            f"file_id bigint, {counts_ddl}, spent decimal(28,2)",
            bucket="file_id",
        )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return statements.validate_lines(batch_df)

    def absorb(self, new_df: DataFrame, batch_id: int) -> None:
        status = F.col("status")
        increments_df = new_df.select(
            "file_id",
            *(
                (status == value).cast("int").alias(name)
                for name, value in self._COUNTS.items()
            ),
            F.when(status == statements.GOOD, F.col("amount")).alias("spent"),
        )
        file_totals_df = (
            increments_df.unionByName(
                self.status.read_matching(new_df, ["file_id"], before=batch_id)
            )
            .groupBy("file_id")
            .agg(
                *(F.sum(name).alias(name) for name in self._COUNTS),
                coalesce_zero(total("spent")).alias("spent"),
            )
        )
        run_concurrently(
            self.spark,
            partial(self.transactions.append, batch_id, statements.good_lines(new_df)),
            partial(self.quarantine.append, batch_id, statements.bad_lines(new_df)),
            partial(self.status.upsert, batch_id, file_totals_df, ["file_id"]),
        )

    def result(self) -> DataFrame:
        return self.status.read()
