"""Persisted budget and anomaly alerts that are recomputed when the ledger is corrected.

A single correction shifts a category's mean or a day's baseline, so it can raise or withdraw alerts
on unchanged rows. All alerts for an affected account are therefore recomputed from a ledger
bucketed by account. Other accounts are not modified.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.money import cast_to_total
from spendloom.jobs.corrections import CorrectedLedger, owners
from spendloom.operators import anomalies, budgets
from spendloom.operators.summaries import ACCOUNT
from spendloom.plans.lineage import all_cached, materialize
from spendloom.plans.parts import union_splits, split_skewed_keys
from spendloom.sources.batches import BatchTable
from spendloom.sources.storage import join_path
from spendloom.sources.tables import to_ledger

_ALERT_KEY = ("account_id", "kind", "alert_date", "category", "transaction_id")
_AMOUNT_COLUMNS = ("amount_before", "amount_after")
_STATE_SCHEMA = """
    account_id bigint, kind string, alert_date date, category string, transaction_id bigint,
    amount_before decimal(28,2), amount_after decimal(28,2)
"""


def current_alerts(ledger: DataFrame) -> DataFrame:
    """Return over-budget category-months and anomalous transactions and days, with amounts."""
    over_budget = budgets.budget_status(ledger).filter("alert")
    alerts_by_kind = {
        "budget": over_budget.withColumnsRenamed(
            {"month_start": "txn_date", "spent": "amount"}
        ),
        "transaction": anomalies.transaction_anomalies(ledger),
        "day": anomalies.daily_scores(ledger).filter("flagged"),
    }
    alerts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (df.withColumn("kind", F.lit(kind)) for kind, df in alerts_by_kind.items()),
    )
    dated_alerts = alerts.withColumnRenamed("txn_date", "alert_date")
    return dated_alerts.select(*_ALERT_KEY, cast_to_total("amount").alias("amount"))


@contextmanager
def _compute_block_alerts(transactions: DataFrame) -> Iterator[DataFrame]:
    """Yield ``current_alerts`` for a ``with`` block, shuffling the required columns only once."""
    ledger = to_ledger(transactions.drop("vendor", "payment_method"))
    with all_cached(split_skewed_keys(ledger, "account_id")) as splits:
        yield union_splits(map(current_alerts, splits), "account_id")


class RevisedAlerts:
    """Tracks each alert's amount in both the original and the corrected ledger."""

    def __init__(self, spark: SparkSession, output: str):
        self.corrected = CorrectedLedger(spark, output, bucket="account_id")
        self.alerts = BatchTable(
            spark, join_path(output, "alerts"), _STATE_SCHEMA, bucket="account_id"
        )

    def store(self, ledger: DataFrame) -> None:
        """Write the original ledger, one row per transaction, and its alerts as batch 0."""
        if self.alerts.is_done(0):
            return
        self.corrected.store(ledger)
        amount_columns = dict.fromkeys(_AMOUNT_COLUMNS, F.col("amount"))
        with _compute_block_alerts(self.corrected.read()) as alerts:
            self.alerts.append(0, alerts.withColumns(amount_columns))

    def merge(self, batch_id: int, corrections: DataFrame) -> None:
        """Apply a correction batch (numbered from 1) and recompute alerts for affected accounts."""
        if batch_id < 1:
            raise ValueError("batch 0 is the uncorrected ledger")
        if self.alerts.is_done(batch_id):
            return
        changes = materialize(self.corrected.winning_changes(batch_id, corrections))
        self.corrected.apply(batch_id, changes)

        changed_accounts = owners(changes)
        stored_alerts = self.alerts.read_matching(
            changed_accounts, ACCOUNT, before=batch_id
        )
        with _compute_block_alerts(
            self.corrected.read_accounts(changed_accounts, after=batch_id)
        ) as alerts:
            recomputed_alerts = alerts.withColumnRenamed("amount", "amount_after")
            revised_alerts = (
                stored_alerts.filter("amount_before IS NOT NULL")
                .drop("amount_after")
                .unionByName(recomputed_alerts, allowMissingColumns=True)
                .groupBy(*_ALERT_KEY)
                .agg(*(F.max(name).alias(name) for name in _AMOUNT_COLUMNS))
            )
            self.alerts.upsert(
                batch_id, revised_alerts, ACCOUNT, cleared=changed_accounts
            )

    def read(self) -> DataFrame:
        """Return the alerts from both ledgers with status ``raised``, ``withdrawn`` or ``kept``."""
        status = (
            F.when(F.isnull("amount_before"), "raised")
            .when(F.isnull("amount_after"), "withdrawn")
            .otherwise("kept")
        )
        return self.alerts.read().select(
            *_ALERT_KEY, status.alias("status"), *_AMOUNT_COLUMNS
        )
