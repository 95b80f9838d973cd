"""A persisted category-month summary that is updated incrementally with each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.operators.summaries import CATEGORY_MONTH, summarise
from spendloom.plans.lineage import materialize
from spendloom.sources.batches import BatchTable
from spendloom.sources.storage import join_path

_STATE_SCHEMA = """
    account_id bigint, category string, month_start date, txns bigint, spent decimal(28,2),
    day_mask int, max_budget decimal(18,2), last_posted_at timestamp_ntz
"""


class MonthlySummary:
    """Totals per account, category and month.

    Every stored aggregate is mergeable, including distinct days, which are stored as a bitmask.
    Earlier transactions therefore never need to be reread, even for late-arriving rows.
    """

    def __init__(self, spark: SparkSession, output: str):
        path = join_path(output, "summary")
        self.table = BatchTable(
            spark, path, _STATE_SCHEMA, month="month_start", bucket="account_id"
        )

    def add(self, batch_id: int, ledger: DataFrame) -> None:
        """Merge a batch into the affected category-months, unless it was already processed."""
        if self.table.is_done(batch_id):
            return
        batch_df = materialize(
            summarise(ledger, *CATEGORY_MONTH).select(*self.table.schema.names)
        )
        stored_df = self.table.read_matching(batch_df, CATEGORY_MONTH, before=batch_id)
        merged_df = summarise(batch_df.unionByName(stored_df), *CATEGORY_MONTH)
        self.table.upsert(batch_id, merged_df, CATEGORY_MONTH, cleared=batch_df)

    def read(self) -> DataFrame:
        """Read the summary of all batches processed so far."""
        return self.table.read().select(
            *CATEGORY_MONTH,
            "txns",
            "spent",
            F.bit_count("day_mask").alias("spend_days"),
            F.col("max_budget").alias("budget"),
            "last_posted_at",
        )
