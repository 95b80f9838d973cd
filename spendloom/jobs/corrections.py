"""A persisted ledger that merges in later inserts, updates and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from spendloom.plans.groups import top_k
from spendloom.plans.lineage import materialize
from spendloom.plans.parts import small_tasks
from spendloom.plans.sieve import without_copies
from spendloom.plans.skew import find_skewed_keys
from spendloom.sources.batches import BatchTable
from spendloom.sources.schemas import CORRECTIONS_SCHEMA, PURCHASE_COLUMNS
from spendloom.sources.storage import join_path

TRANSACTION_COLUMNS = ("transaction_id", "account_id", *PURCHASE_COLUMNS)

_KEY_COLUMNS = ["transaction_id"]
_STATE_SCHEMA = StructType(
    [*CORRECTIONS_SCHEMA, StructField("in_ledger", BooleanType())]
)


def owners(changes: DataFrame) -> DataFrame:
    """Return the (transaction, account) pairs affected by the output of ``winning_changes``.

    A change that moves a transaction between accounts yields a row for each account.
    """
    was_stored = F.col("in_ledger") | F.isnotnull("stored_version")
    old_account = F.when(was_stored, F.col("former_account")).otherwise(
        F.col("account_id")
    )
    accounts = F.explode(F.array_distinct(F.array("account_id", old_account)))
    return changes.select("transaction_id", accounts.alias("account_id"))


class CorrectedLedger:
    """The latest version of each transaction, hash-bucketed by transaction id or account.

    Deletes are stored as tombstones, so a late-arriving older update cannot restore a deleted
    transaction. This makes the result independent of how changes are ordered and batched.
    """

    def __init__(
        self, spark: SparkSession, output: str, bucket: str = "transaction_id"
    ):
        path = join_path(output, "ledger")
        self.table = BatchTable(spark, path, _STATE_SCHEMA, bucket=bucket)
        self._by_id = [bucket] == _KEY_COLUMNS

    def store(self, ledger: DataFrame) -> None:
        """Deduplicate the uncorrected ledger and write it as batch 0.

        When bucketing by account, the ledger is shuffled to co-locate each account's rows.
        """
        if self.table.is_done(0):
            return
        initial_metadata = {
            "change_id": F.lit(None),
            "changed_at": F.lit(None),
            "is_delete": F.lit(False),
            "in_ledger": F.lit(True),
        }
        df = ledger.select(*TRANSACTION_COLUMNS)
        with small_tasks(df.sparkSession, df.count()):
            if self._by_id and self.table.fills_files(df):
                deduped_df = without_copies(df, _KEY_COLUMNS)
                self.table.append(
                    0, deduped_df.withColumns(initial_metadata), in_place=True
                )
                return
            # Only a skewed account can have enough duplicates of one row to overload a task.
            if (is_skewed := find_skewed_keys(df, ["account_id"])) is not None:
                df = df.filter(~is_skewed).union(df.filter(is_skewed).distinct())
            self.table.append_distinct(
                0, df.withColumns(initial_metadata), "transaction_id"
            )

    def merge(self, batch_id: int, corrections: DataFrame) -> None:
        """Merge a batch of corrections, writing only the affected buckets. Ids start at 1."""
        if batch_id < 1:
            raise ValueError("batch 0 is the uncorrected ledger")
        if not self.table.is_done(batch_id):
            self.apply(
                batch_id, materialize(self.winning_changes(batch_id, corrections))
            )

    def winning_changes(self, batch_id: int, corrections: DataFrame) -> DataFrame:
        """Return each transaction's latest change, if newer than the stored version.

        The previously stored account is included as ``former_account``.
        """
        newest_first = [F.desc("changed_at"), F.desc("change_id")]
        version = F.struct("changed_at", "change_id")
        stored_df = self.table.read_matching(
            corrections, _KEY_COLUMNS, before=batch_id
        ).select(
            "transaction_id",
            "in_ledger",
            F.col("account_id").alias("former_account"),
            F.when(F.isnotnull("change_id"), version).alias("stored_version"),
        )
        return (
            top_k(corrections, _KEY_COLUMNS, newest_first, 1, "recency")
            .join(stored_df, _KEY_COLUMNS, "left")
            .filter(F.isnull("stored_version") | (version > F.col("stored_version")))
            .withColumn("in_ledger", F.coalesce("in_ledger", F.lit(False)))
        )

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert a batch's ``winning_changes``."""
        self.table.upsert(batch_id, changes, _KEY_COLUMNS, cleared=owners(changes))

    def read_accounts(self, accounts: DataFrame, after: int) -> DataFrame:
        """Read the given accounts' transactions as of batch ``after``, which must be the latest."""
        stored_df = self.table.read_matching(accounts, ["account_id"], before=after + 1)
        return stored_df.filter(~F.col("is_delete")).select(*TRANSACTION_COLUMNS)

    def read(self) -> DataFrame:
        """Read the non-deleted transactions, with their ``origin`` and latest ``change_id``."""
        origin = (
            F.when(F.isnull("change_id"), "ledger")
            .when(F.col("in_ledger"), "updated")
            .otherwise("inserted")
        )
        active_df = self.table.read().filter(~F.col("is_delete"))
        return active_df.select(
            *TRANSACTION_COLUMNS, origin.alias("origin"), "change_id"
        )
